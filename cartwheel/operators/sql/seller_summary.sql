-- Orders, revenue and review score per seller.
-- uses: line_review_pairs
SELECT seller_id, seller_city, seller_state,
       count(DISTINCT order_id) AS total_orders,
       sum(amount)::DOUBLE AS total_revenue,
       avg(review_score) AS avg_review_score
FROM line_review_pairs
GROUP BY seller_id, seller_city, seller_state
