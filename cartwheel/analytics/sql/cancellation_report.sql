-- Unsold orders per month and status, with the money tied to them.
-- uses: orders_deduplicated, readable_date
WITH valued AS (
    SELECT order_status,
           CASE WHEN regexp_full_match(order_purchase_timestamp, (FROM readable_date))
                THEN date_trunc('month', try_cast(trim(order_purchase_timestamp) AS DATE))::DATE
           END AS purchase_month,
           (SELECT sum(price + freight_value) FROM raw_order_items i WHERE i.order_id = o.order_id)
               AS items,
           (SELECT sum(payment_value) FROM raw_payments p WHERE p.order_id = o.order_id) AS paid
    FROM orders_deduplicated o
)
SELECT purchase_month, order_status, count(*) AS order_count,
       count(*) / sum(count(*)) OVER (PARTITION BY purchase_month) AS month_share,
       coalesce(sum(items), 0)::DOUBLE AS item_value,
       coalesce(sum(paid), 0)::DOUBLE AS paid_value
FROM valued
GROUP BY purchase_month, order_status
QUALIFY coalesce(order_status, '') NOT IN ('delivered', 'shipped')
