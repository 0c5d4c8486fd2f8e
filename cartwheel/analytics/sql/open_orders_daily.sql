-- New, open and overdue orders per customer state on every day of 2022 and 2023.
-- uses: orders_clean
WITH order_days AS (
    SELECT customer_state, order_purchase_timestamp::DATE AS bought,
           coalesce(order_delivered_customer_date::DATE, 'infinity') AS arrived,
           order_estimated_delivery_date::DATE AS promised,
           unnest(generate_series(DATE '2022-01-01', DATE '2023-12-31', INTERVAL 1 DAY))::DATE
               AS report_date
    FROM orders_clean JOIN raw_customers USING (customer_id)
    WHERE order_purchase_timestamp IS NOT NULL
)
SELECT customer_state, report_date,
       count(*) FILTER (bought = report_date) AS new_orders,
       count(*) FILTER (bought <= report_date AND arrived > report_date) AS open_orders,
       count(*) FILTER (bought <= report_date AND arrived > report_date AND promised < report_date)
           AS overdue_orders
FROM order_days
GROUP BY ALL
