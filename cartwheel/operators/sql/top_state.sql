-- The customer state with the most orders.
-- uses: customer_summary
SELECT customer_state, sum(total_orders)::BIGINT AS total_orders
FROM customer_summary
GROUP BY customer_state
ORDER BY 2 DESC, customer_state NULLS LAST
LIMIT 1
