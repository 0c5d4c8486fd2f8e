-- Each category's monthly revenue against the previous month and year.
-- uses: lines
WITH calendar AS (
    SELECT category,
           unnest(generate_series(min(purchase_month), (SELECT max(purchase_month) FROM lines),
                                  INTERVAL 1 MONTH))::DATE AS purchase_month
    FROM lines
    GROUP BY category
), months AS (
    SELECT category, purchase_month, count(DISTINCT order_id) AS total_orders,
           coalesce(sum(amount), 0) AS sold
    FROM calendar LEFT JOIN lines USING (category, purchase_month)
    GROUP BY ALL
)
SELECT category, purchase_month, total_orders, sold::DOUBLE AS revenue,
       (sum(sold) OVER timeline)::DOUBLE AS running_revenue,
       revenue / nullif(lag(revenue, 1) OVER timeline, 0) AS month_ratio,
       revenue / nullif(lag(revenue, 12) OVER timeline, 0) AS year_ratio
FROM months
WINDOW timeline AS (PARTITION BY category ORDER BY purchase_month)
