-- Raw order rows that do not reach the item-level table, with the first reason why.
SELECT *
FROM (SELECT *,
             CASE WHEN order_id IS NULL THEN 'null_order_id'
                  WHEN customer_id IS NULL THEN 'null_customer_id'
                  WHEN row_number() OVER (
                      PARTITION BY order_id
                      ORDER BY customer_id, order_status, order_purchase_timestamp,
                               order_approved_at, order_delivered_carrier_date,
                               order_delivered_customer_date, order_estimated_delivery_date) > 1
                      THEN 'duplicate'
                  WHEN coalesce(order_status, '') NOT IN ('delivered', 'shipped') THEN 'status'
                  WHEN order_id NOT IN (SELECT order_id FROM raw_order_items) THEN 'no_items'
                  WHEN customer_id NOT IN (SELECT customer_id FROM raw_customers)
                      THEN 'unknown_customer'
             END AS reason
      FROM raw_orders)
WHERE reason IS NOT NULL
