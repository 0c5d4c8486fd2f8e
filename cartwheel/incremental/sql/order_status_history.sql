-- The periods that each order spent in one status.
WITH runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY order_id ORDER BY updated_at, update_id) AS update_no,
           update_no - row_number() OVER (
               PARTITION BY order_id, order_status ORDER BY updated_at, update_id) AS run
    FROM (SELECT DISTINCT * FROM order_updates WHERE order_status IS NOT NULL)
)
SELECT order_id,
       (row_number() OVER periods)::INTEGER AS period_no,
       order_status,
       min(updated_at) AS valid_from,
       lead(min(updated_at)) OVER periods AS valid_to,
       valid_to IS NULL AS is_current,
       count(*) AS update_count
FROM runs
GROUP BY order_id, order_status, run
WINDOW periods AS (PARTITION BY order_id ORDER BY min(update_no))
