-- Hours that clean orders spend in approval, handling and transit, per purchase month.
-- uses: orders_clean
WITH stages AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
           unnest(['approval', 'handling', 'transit']) AS stage,
           epoch(unnest([order_approved_at - order_purchase_timestamp,
                         order_delivered_carrier_date - order_approved_at,
                         order_delivered_customer_date - order_delivered_carrier_date])) AS took
    FROM orders_clean
)
SELECT purchase_month, stage, count(*) AS order_count, avg(took) / 3600 AS avg_hours,
       quantile_disc(took, 0.5) / 3600 AS median_hours, quantile_disc(took, 0.9) / 3600 AS p90_hours
FROM stages
WHERE took >= 0
GROUP BY purchase_month, stage
