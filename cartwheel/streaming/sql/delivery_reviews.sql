-- Each delivery with the reviews answered within 14 days, or with nulls.
-- uses: distinct_updates
SELECT update_id, d.order_id, updated_at AS delivered_at,
       review_id, review_score, review_answer_timestamp
FROM (FROM distinct_updates WHERE order_status = 'delivered') d
LEFT JOIN (SELECT DISTINCT review_id, order_id, review_score, review_answer_timestamp
           FROM raw_reviews) r
       ON r.order_id = d.order_id
      AND review_answer_timestamp BETWEEN updated_at AND updated_at + INTERVAL 14 DAY
