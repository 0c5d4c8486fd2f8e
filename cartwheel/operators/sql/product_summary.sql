-- Units, revenue, orders and mean freight per category.
-- uses: lines
SELECT category AS product_category_name,
       count(order_item_id) AS total_units_sold,
       sum(amount)::DOUBLE AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       avg(freight_value)::DOUBLE AS avg_freight_value
FROM lines
GROUP BY category
