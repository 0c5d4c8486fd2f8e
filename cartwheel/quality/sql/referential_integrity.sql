-- Orphans, unused parents and the largest family in each relation.
WITH relations (child_table, parent_table) AS (
    VALUES ('raw_orders', 'raw_customers'), ('raw_order_items', 'raw_orders'),
           ('raw_payments', 'raw_orders'), ('raw_reviews', 'raw_orders'),
           ('raw_order_items', 'raw_products'), ('raw_order_items', 'raw_sellers')
), children (child_table, parent_table, id) AS (
    SELECT 'raw_orders', 'raw_customers', customer_id FROM raw_orders
    UNION ALL SELECT 'raw_order_items', 'raw_orders', order_id FROM raw_order_items
    UNION ALL SELECT 'raw_payments', 'raw_orders', order_id FROM raw_payments
    UNION ALL SELECT 'raw_reviews', 'raw_orders', order_id FROM raw_reviews
    UNION ALL SELECT 'raw_order_items', 'raw_products', product_id FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', 'raw_sellers', seller_id FROM raw_order_items
), parents (parent_table, id, known) AS (
    SELECT 'raw_customers', customer_id, true FROM raw_customers
    UNION SELECT 'raw_orders', order_id, true FROM raw_orders
    UNION SELECT 'raw_products', product_id, true FROM raw_products
    UNION SELECT 'raw_sellers', seller_id, true FROM raw_sellers
), families AS (
    SELECT child_table, parent_table, children.id, known, count(*) AS size
    FROM children LEFT JOIN parents USING (parent_table, id)
    GROUP BY ALL
)
SELECT child_table, parent_table,
       coalesce(sum(size), 0)::BIGINT AS child_rows,
       coalesce(sum(size) FILTER (id IS NULL), 0)::BIGINT AS null_keys,
       coalesce(sum(size) FILTER (id IS NOT NULL AND known IS NULL), 0)::BIGINT AS orphan_rows,
       count(id) FILTER (known IS NULL) AS orphan_keys,
       (SELECT count(p.id) FROM parents p WHERE p.parent_table = r.parent_table) - count(known)
           AS childless_parents,
       coalesce(max(size) FILTER (known), 0) AS max_children
FROM relations r LEFT JOIN families USING (child_table, parent_table)
GROUP BY child_table, parent_table
