-- Control totals of the cleaned layer.
-- uses: lines, payments_summary
SELECT 'orders_consolidated' AS table_name, count(*) AS row_count, 29 AS column_count,
       count(DISTINCT order_id) AS order_count, sum(amount)::DOUBLE AS total_amount
FROM lines
UNION ALL
SELECT 'payments_summary', count(*), 4, count(DISTINCT order_id), sum(total_payment_value)
FROM payments_summary
