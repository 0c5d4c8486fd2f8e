-- How often, how far and how many times in a row each seller ships late.
-- uses: lines
WITH parcels AS (
    SELECT seller_id, order_id, min(shipping_limit_date) AS deadline,
           epoch_us(order_delivered_carrier_date) - epoch_us(deadline) AS overrun,
           overrun > 0 AS late
    FROM lines
    WHERE seller_id IS NOT NULL AND shipping_limit_date IS NOT NULL
      AND order_delivered_carrier_date IS NOT NULL
    GROUP BY seller_id, order_id, order_delivered_carrier_date
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY deadline, order_id)
              - row_number() OVER (PARTITION BY seller_id, late ORDER BY deadline, order_id) AS run
    FROM parcels
)
SELECT seller_id, count(*) AS shipments, count(*) FILTER (late) AS late_shipments,
       late_shipments / shipments AS late_rate,
       avg(overrun) FILTER (late) / 3.6e9 AS avg_hours_late,
       max(if(late, run_length, 0)) AS longest_late_streak
FROM (SELECT *, count(*) OVER (PARTITION BY seller_id, late, run) AS run_length FROM runs)
GROUP BY seller_id
