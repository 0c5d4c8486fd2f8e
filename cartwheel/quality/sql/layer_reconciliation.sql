-- Rows and revenue from the raw items to the summaries.
-- uses: line_review_pairs, product_summary, customer_summary, seller_summary
WITH steps (step, name, row_count, amount) AS (
    SELECT 1, 'raw_items', count(*), sum(price + freight_value) FROM raw_order_items
    UNION ALL
    SELECT 2, 'clean_orders', count(*), sum(price + freight_value)
    FROM raw_order_items JOIN orders_clean USING (order_id)
    UNION ALL
    SELECT 3, 'known_customers', count(*), sum(price + freight_value)
    FROM raw_order_items JOIN orders_clean USING (order_id) JOIN raw_customers USING (customer_id)
    UNION ALL
    SELECT 4, 'orders_consolidated', count(*), sum(amount) FROM lines
    UNION ALL
    SELECT 5, 'product_summary', count(*), sum(total_revenue::DECIMAL(28, 2)) FROM product_summary
    UNION ALL
    SELECT 6, 'review_join', count(*), sum(amount) FROM line_review_pairs
    UNION ALL
    SELECT 7, 'customer_summary', count(*), sum(total_revenue::DECIMAL(28, 2)) FROM customer_summary
    UNION ALL
    SELECT 8, 'seller_summary', count(*), sum(total_revenue::DECIMAL(28, 2)) FROM seller_summary
)
SELECT step, name AS "checkpoint", row_count, coalesce(amount, 0)::DOUBLE AS revenue,
       (coalesce(amount, 0) - lag(coalesce(amount, 0)) OVER (ORDER BY step))::DOUBLE
           AS revenue_change
FROM steps
