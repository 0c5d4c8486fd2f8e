-- Each seller's daily sales with trailing totals.
-- uses: lines
WITH days AS (
    SELECT seller_id, purchase_date, count(DISTINCT order_id) AS day_orders,
           coalesce(sum(amount), 0) AS sold
    FROM lines
    WHERE seller_id IS NOT NULL AND purchase_date IS NOT NULL
    GROUP BY ALL
)
SELECT seller_id, purchase_date, day_orders, sold::DOUBLE AS day_revenue,
       (sum(sold) OVER (timeline RANGE INTERVAL 6 DAY PRECEDING))::DOUBLE AS revenue_7d,
       (sum(sold) OVER (timeline RANGE INTERVAL 29 DAY PRECEDING))::DOUBLE AS revenue_30d,
       (sum(day_orders) OVER (timeline RANGE INTERVAL 29 DAY PRECEDING))::BIGINT AS orders_30d,
       (purchase_date - lag(purchase_date) OVER timeline)::INTEGER AS days_since_previous
FROM days
WINDOW timeline AS (PARTITION BY seller_id ORDER BY purchase_date)
