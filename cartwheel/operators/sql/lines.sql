-- The item-level table with the values that analyses derive from it.
-- uses: orders_consolidated
SELECT *,
       price + freight_value AS amount,
       coalesce(product_category_name, 'uncategorized') AS category,
       order_purchase_timestamp::DATE AS purchase_date,
       date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month
FROM orders_consolidated
