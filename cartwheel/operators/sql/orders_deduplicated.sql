-- The least row of each order, with its number of rows and of different rows.
SELECT * EXCLUDE (repeats),
       sum(repeats) OVER (PARTITION BY order_id)::BIGINT AS copies,
       count(*) OVER (PARTITION BY order_id) AS versions
FROM (SELECT *, count(*) AS repeats
      FROM raw_orders
      WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
      GROUP BY ALL)
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY customer_id, order_status NULLS LAST, order_purchase_timestamp NULLS LAST,
             order_approved_at NULLS LAST, order_delivered_carrier_date NULLS LAST,
             order_delivered_customer_date NULLS LAST, order_estimated_delivery_date NULLS LAST) = 1
