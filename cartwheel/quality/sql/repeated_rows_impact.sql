-- Exact repeats among the items and payments of clean orders, and the money that they add.
-- uses: orders_clean
WITH numbered AS (
    SELECT 'raw_order_items' AS table_name, order_id, price + freight_value AS amount,
           row_number() OVER (PARTITION BY item) > 1 AS is_repeat
    FROM raw_order_items item
    UNION ALL
    SELECT 'raw_payments', order_id, payment_value, row_number() OVER (PARTITION BY payment) > 1
    FROM raw_payments payment
)
SELECT table_name, count(*) AS row_count, count(*) FILTER (is_repeat) AS repeated_rows,
       count(DISTINCT order_id) FILTER (is_repeat) AS affected_orders,
       coalesce(sum(amount) FILTER (is_repeat), 0)::DOUBLE AS repeated_amount,
       repeated_amount / nullif(sum(amount), 0) AS repeated_share
FROM numbered SEMI JOIN orders_clean USING (order_id)
GROUP BY table_name
