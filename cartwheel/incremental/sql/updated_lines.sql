-- The item-level table after all updates.
-- uses: updated_clean_orders
SELECT order_id, order_item_id, i.product_id, i.seller_id, customer_unique_id, customer_state,
       order_status, order_purchase_timestamp, order_delivered_customer_date,
       product_category_name, seller_state, price, freight_value, last_update_id
FROM updated_clean_orders
JOIN raw_order_items i USING (order_id)
JOIN raw_customers USING (customer_id)
LEFT JOIN raw_products p ON p.product_id = i.product_id
LEFT JOIN raw_sellers s ON s.seller_id = i.seller_id
