-- The seller summary over all reviews, next to its figures before December 2023.
-- uses: seller_summary
SELECT s.*, initial_revenue, initial_review_score
FROM seller_summary s
JOIN (SELECT seller_id, sum(amount)::DOUBLE AS initial_revenue,
             avg(review_score) AS initial_review_score
      FROM lines
      LEFT JOIN (FROM raw_reviews
                 WHERE review_answer_timestamp IS NULL
                    OR review_answer_timestamp < TIMESTAMP '2023-12-01') USING (order_id)
      GROUP BY seller_id) i ON i.seller_id IS NOT DISTINCT FROM s.seller_id
