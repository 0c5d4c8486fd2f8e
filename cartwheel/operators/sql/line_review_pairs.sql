-- Each line once per review of its order, and once if there is none.
-- uses: lines
SELECT lines.*, review_score
FROM lines LEFT JOIN raw_reviews USING (order_id)
