-- The clean orders that the updates insert, change or remove.
-- uses: orders_clean, updated_clean_orders
SELECT order_id,
       CASE WHEN o.order_id IS NULL THEN 'insert'
            WHEN n.order_id IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       o.order_status AS old_status,
       n.order_status AS new_status,
       CASE WHEN change_type = 'update' THEN concat_ws(',',
           if(o.customer_id <> n.customer_id, 'customer_id', NULL),
           if(o.order_status <> n.order_status, 'order_status', NULL),
           if(o.order_purchase_timestamp IS DISTINCT FROM n.order_purchase_timestamp,
              'order_purchase_timestamp', NULL),
           if(o.order_approved_at IS DISTINCT FROM n.order_approved_at, 'order_approved_at', NULL),
           if(o.order_delivered_carrier_date IS DISTINCT FROM n.order_delivered_carrier_date,
              'order_delivered_carrier_date', NULL),
           if(o.order_delivered_customer_date IS DISTINCT FROM n.order_delivered_customer_date,
              'order_delivered_customer_date', NULL),
           if(o.order_estimated_delivery_date IS DISTINCT FROM n.order_estimated_delivery_date,
              'order_estimated_delivery_date', NULL)) END AS changed_columns
FROM orders_clean o FULL JOIN updated_clean_orders n USING (order_id)
WHERE changed_columns IS DISTINCT FROM ''
