-- Control totals of all twelve tables.
-- uses: silver_totals, gold_totals
SELECT 'silver' AS layer, * FROM silver_totals
UNION ALL
SELECT 'gold', * FROM gold_totals
UNION ALL
SELECT 'bronze', 'orders', count(*), 9, count(DISTINCT order_id), NULL FROM raw_orders
UNION ALL
SELECT 'bronze', 'order_items', count(*), 8, count(DISTINCT order_id),
       sum(price + freight_value)::DOUBLE
FROM raw_order_items
UNION ALL
SELECT 'bronze', 'customers', count(*), 6, NULL, NULL FROM raw_customers
UNION ALL
SELECT 'bronze', 'products', count(*), 10, NULL, NULL FROM raw_products
UNION ALL
SELECT 'bronze', 'sellers', count(*), 5, NULL, NULL FROM raw_sellers
UNION ALL
SELECT 'bronze', 'payments', count(*), 6, count(DISTINCT order_id), sum(payment_value)::DOUBLE
FROM raw_payments
UNION ALL
SELECT 'bronze', 'reviews', count(*), 8, count(DISTINCT order_id), NULL FROM raw_reviews
