-- Orders, revenue, order value and review score per buyer and place.
-- uses: line_review_pairs
SELECT customer_unique_id AS customer_id, customer_city, customer_state,
       count(DISTINCT order_id) AS total_orders,
       sum(amount)::DOUBLE AS total_revenue,
       total_revenue / total_orders AS avg_order_value,
       avg(review_score) AS avg_review_score
FROM line_review_pairs
GROUP BY customer_unique_id, customer_city, customer_state
