-- Control totals of the summaries.
-- uses: customer_summary, product_summary, seller_summary
SELECT 'customer_summary' AS table_name, count(*) AS row_count, 7 AS column_count,
       sum(total_orders)::BIGINT AS total_orders, sum(total_revenue) AS total_revenue
FROM customer_summary
UNION ALL
SELECT 'product_summary', count(*), 5, sum(total_orders)::BIGINT, sum(total_revenue)
FROM product_summary
UNION ALL
SELECT 'seller_summary', count(*), 6, sum(total_orders)::BIGINT, sum(total_revenue)
FROM seller_summary
