-- Sales by month, state and category with every subtotal.
-- uses: lines
SELECT grouping(purchase_month, customer_state, category)::INTEGER AS level,
       purchase_month, customer_state, category,
       count(*) AS line_count,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_unique_id) AS buyers,
       sum(amount)::DOUBLE AS revenue
FROM lines
GROUP BY CUBE (purchase_month, customer_state, category)
HAVING count(*) > 0
