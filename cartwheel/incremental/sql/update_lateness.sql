-- Per day, how late, repeated and out of order the change log arrived.
WITH changes AS (
    SELECT order_id, update_id, updated_at, received_at, count(*) AS copies,
           (epoch_us(received_at) - epoch_us(updated_at)) / 1e6 AS lag
    FROM order_updates
    GROUP BY order_id, update_id, updated_at, received_at
)
SELECT received_at::DATE AS received_date,
       sum(copies)::BIGINT AS deliveries,
       count(*) AS updates,
       count(*) FILTER (lag > 3600) AS over_hour,
       count(*) FILTER (lag > 86400) AS over_day,
       count(*) FILTER (lag < 0) AS negative_lag,
       count(*) FILTER (EXISTS (
           FROM changes n
           WHERE n.order_id = c.order_id AND n.received_at < c.received_at
             AND (n.updated_at, n.update_id) > (c.updated_at, c.update_id))) AS superseded,
       max(lag) AS max_lag_seconds
FROM changes c
GROUP BY 1
