-- The words that mark unhappy reviews.
WITH texts AS (
    SELECT review_score,
           list_distinct(
               regexp_extract_all(lower(nfc_normalize(review_comment_message)), '\pL{3,}'))
               AS terms
    FROM (SELECT DISTINCT review_id, review_score, review_comment_message FROM raw_reviews)
    WHERE review_score BETWEEN 1 AND 5 AND len(terms) > 0
)
SELECT term, count(*) AS comments, count(*) FILTER (review_score <= 2) AS low_comments,
       avg(review_score) AS avg_review_score,
       low_comments / count(*)
           / (SELECT nullif(avg((t.review_score <= 2)::INTEGER), 0) FROM texts t)
           AS lift
FROM (SELECT review_score, unnest(terms) AS term FROM texts)
GROUP BY term
HAVING count(*) >= 5
