-- The customer summary after all updates.
-- uses: updated_clean_orders
SELECT customer_unique_id AS customer_id, customer_city, customer_state,
       count(DISTINCT order_id) AS total_orders,
       sum(price + freight_value)::DOUBLE AS total_revenue,
       total_revenue / total_orders AS avg_order_value,
       avg(review_score) AS avg_review_score
FROM updated_clean_orders
JOIN raw_order_items USING (order_id)
JOIN raw_customers USING (customer_id)
LEFT JOIN raw_reviews USING (order_id)
GROUP BY customer_unique_id, customer_city, customer_state
