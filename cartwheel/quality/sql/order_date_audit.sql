-- Missing, unreadable and out-of-sequence values per order date column.
-- uses: readable_date
WITH texts (column_name, own, prior) AS (
    SELECT 'order_purchase_timestamp', order_purchase_timestamp, NULL FROM raw_orders
    UNION ALL
    SELECT 'order_approved_at', order_approved_at, order_purchase_timestamp FROM raw_orders
    UNION ALL
    SELECT 'order_delivered_carrier_date', order_delivered_carrier_date, order_approved_at
    FROM raw_orders
    UNION ALL
    SELECT 'order_delivered_customer_date', order_delivered_customer_date,
           order_delivered_carrier_date
    FROM raw_orders
    UNION ALL
    SELECT 'order_estimated_delivery_date', order_estimated_delivery_date, order_purchase_timestamp
    FROM raw_orders
), dates AS (
    SELECT column_name, own, 1 AS one,
           CASE WHEN regexp_full_match(own, (FROM readable_date))
                THEN try_cast(trim(own) AS TIMESTAMP) END AS own_time,
           CASE WHEN regexp_full_match(prior, (FROM readable_date))
                THEN try_cast(trim(prior) AS TIMESTAMP) END AS prior_time
    FROM texts
)
SELECT column_name,
       count(one) - count(own) AS null_count,
       count(own_time) AS parsed_count,
       count(own) - count(own_time) AS unreadable_count,
       count(*) FILTER (own_time < prior_time) AS out_of_sequence,
       min(own_time) AS earliest,
       max(own_time) AS latest
FROM (SELECT column_name FROM (DESCRIBE raw_orders) OFFSET 3)
LEFT JOIN dates USING (column_name)
GROUP BY column_name
