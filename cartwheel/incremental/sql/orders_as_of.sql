-- Weekly order counts by status, as known then and as they really stood.
-- uses: orders_deduplicated
WITH versions AS (
    SELECT order_id, order_status FROM orders_deduplicated
    UNION ALL BY NAME
    SELECT order_id, order_status, update_id, updated_at, received_at
    FROM order_updates WHERE customer_id IS NOT NULL
), seen AS (
    SELECT *, unnest(['known', 'actual']) AS sense
    FROM (SELECT *, unnest(generate_series(
              TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01', INTERVAL 7 DAY)) AS taken_at
          FROM versions)
), latest AS (
    SELECT *
    FROM seen
    WHERE update_id IS NULL OR if(sense = 'known', received_at, updated_at) < taken_at
    QUALIFY row_number() OVER (PARTITION BY order_id, taken_at, sense
                               ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT taken_at::DATE AS snapshot_date, order_status,
       count(*) FILTER (sense = 'known') AS known_orders,
       count(*) FILTER (sense = 'actual') AS actual_orders
FROM latest
GROUP BY ALL
