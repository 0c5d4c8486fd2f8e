-- The category summary under English names.
-- uses: lines
SELECT coalesce(product_category_name_english, l.category) AS category,
       count(DISTINCT l.category) AS source_categories,
       bool_and(product_category_name_english IS NOT NULL) AS translated,
       count(order_item_id) AS total_units_sold,
       sum(amount)::DOUBLE AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       avg(freight_value)::DOUBLE AS avg_freight_value
FROM lines l LEFT JOIN category_translations t ON t.product_category_name = l.category
GROUP BY 1
