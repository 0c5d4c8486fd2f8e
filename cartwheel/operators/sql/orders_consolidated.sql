-- Every item of a clean order with a known customer, fully described.
-- uses: orders_clean
SELECT i.seller_id, i.product_id, o.customer_id, o.order_id,
       o.* EXCLUDE (order_id, customer_id),
       i.* EXCLUDE (order_id, product_id, seller_id),
       c.* EXCLUDE (customer_id),
       p.* EXCLUDE (product_id),
       s.* EXCLUDE (seller_id)
FROM orders_clean o
JOIN raw_order_items i ON i.order_id = o.order_id
JOIN raw_customers c ON c.customer_id = o.customer_id
LEFT JOIN raw_products p ON p.product_id = i.product_id
LEFT JOIN raw_sellers s ON s.seller_id = i.seller_id
