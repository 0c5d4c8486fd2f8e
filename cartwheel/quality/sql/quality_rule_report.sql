-- The violations of each declared rule.
WITH results (rule, table_name, rows_checked, violations) AS (
    SELECT 'order_id_null', 'raw_orders', count(*), count(*) - count(order_id) FROM raw_orders
    UNION ALL
    SELECT 'customer_id_null', 'raw_orders', count(*), count(*) - count(customer_id) FROM raw_orders
    UNION ALL
    SELECT 'order_id_repeated', 'raw_orders', count(*), count(order_id) - count(DISTINCT order_id)
    FROM raw_orders
    UNION ALL
    SELECT 'status_unknown', 'raw_orders', count(*),
           count(*) FILTER (order_status IS NULL OR order_status NOT IN (
               'created', 'approved', 'processing', 'invoiced', 'shipped', 'delivered', 'canceled',
               'unavailable'))
    FROM raw_orders
    UNION ALL
    SELECT 'item_amount_invalid', 'raw_order_items', count(*),
           count(*) FILTER (price IS NULL OR price < 0
                            OR freight_value IS NULL OR freight_value < 0)
    FROM raw_order_items
    UNION ALL
    SELECT 'item_key_repeated', 'raw_order_items', count(*),
           count(order_item_id)
               - count(DISTINCT (order_id, order_item_id)) FILTER (order_item_id IS NOT NULL)
    FROM raw_order_items
    UNION ALL
    SELECT 'payment_value_negative', 'raw_payments', count(*), count(*) FILTER (payment_value < 0)
    FROM raw_payments
    UNION ALL
    SELECT 'score_invalid', 'raw_reviews', count(*),
           count(*) FILTER (review_score IS NULL OR review_score < 1 OR review_score > 5)
    FROM raw_reviews
    UNION ALL
    SELECT 'review_repeated', 'raw_reviews', count(*), count(order_id) - count(DISTINCT order_id)
    FROM raw_reviews
    UNION ALL
    SELECT 'category_null', 'raw_products', count(*), count(*) - count(product_category_name)
    FROM raw_products
)
SELECT *, violations / nullif(rows_checked, 0) AS violation_rate, violations = 0 AS passed
FROM results
