-- Which tables pass the hard rules.
-- uses: orders_clean
WITH checks (table_name, rows_checked, violations) AS (
    SELECT 'raw_orders', count(*), count(*) - count(order_id) FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items', count(*), count(*) - count(order_id) FROM raw_order_items
    UNION ALL
    SELECT 'raw_payments', count(*), count(*) FILTER (order_id IS NULL OR payment_value < 0)
    FROM raw_payments
    UNION ALL
    SELECT 'raw_reviews', count(*), count(*) - count(order_id) FROM raw_reviews
    UNION ALL
    SELECT 'orders_clean', count(*), count(*) - count(order_id) FROM orders_clean
)
SELECT *, violations = 0 AS published, if(violations = 0, rows_checked, 0) AS published_rows
FROM checks
