-- Timely and late changes per status in 24-hour windows that start every six hours.
-- uses: distinct_updates
SELECT time_bucket(INTERVAL 6 HOUR, updated_at) - to_hours(hours_back) AS window_start,
       window_start + INTERVAL 24 HOUR AS window_end,
       order_status,
       count(*) FILTER (received_at <= updated_at + INTERVAL 48 HOUR) AS updates,
       count(*) FILTER (received_at > updated_at + INTERVAL 48 HOUR) AS late_updates
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM distinct_updates)
GROUP BY window_start, order_status
