-- The records of the three exports under common column names.
-- uses: customer_summary, product_summary, seller_summary
SELECT 'gold_customer_summary_export.csv' AS export_name,
       * RENAME (customer_id AS entity, customer_city AS city, customer_state AS state)
FROM customer_summary
UNION ALL BY NAME
SELECT 'gold_product_summary_export.csv' AS export_name, * RENAME (product_category_name AS entity)
FROM product_summary
UNION ALL BY NAME
SELECT 'gold_seller_summary_export.csv' AS export_name,
       * RENAME (seller_id AS entity, seller_city AS city, seller_state AS state)
FROM seller_summary
