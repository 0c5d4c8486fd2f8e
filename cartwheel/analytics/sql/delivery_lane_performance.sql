-- Delivery time and lateness per route from seller state to customer state.
-- uses: lines
SELECT seller_state, customer_state, count(*) AS order_count, avg(days) AS avg_days,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
       count(*) FILTER (late) AS late_orders, late_orders / nullif(count(late), 0) AS late_rate
FROM (SELECT DISTINCT order_id, seller_state, customer_state,
             epoch_us(order_delivered_customer_date - order_purchase_timestamp) / 8.64e10
                 AS days,
             order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS late
      FROM lines
      WHERE order_delivered_customer_date >= order_purchase_timestamp)
GROUP BY seller_state, customer_state
