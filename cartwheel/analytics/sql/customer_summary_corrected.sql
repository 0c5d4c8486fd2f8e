-- Each buyer once, with reviews averaged per order first.
-- uses: lines, order_scores
SELECT customer_unique_id AS customer_id,
       first(customer_city ORDER BY order_purchase_timestamp DESC NULLS LAST, order_id DESC)
           AS customer_city,
       first(customer_state ORDER BY order_purchase_timestamp DESC NULLS LAST, order_id DESC)
           AS customer_state,
       count(*) AS total_orders,
       sum(order_value)::DOUBLE AS total_revenue,
       total_revenue / total_orders AS avg_order_value,
       avg(score) AS avg_review_score
FROM (SELECT order_id, customer_unique_id, customer_city, customer_state, order_purchase_timestamp,
             sum(amount) AS order_value
      FROM lines
      GROUP BY ALL)
LEFT JOIN order_scores USING (order_id)
GROUP BY customer_unique_id
