-- Delivered and shipped orders with their dates as timestamps.
-- uses: orders_deduplicated, readable_date
SELECT order_id, customer_id, order_status,
       CASE WHEN regexp_full_match(COLUMNS('_(timestamp|at|date)$'), (FROM readable_date))
            THEN try_cast(trim(COLUMNS('_(timestamp|at|date)$')) AS TIMESTAMP) END
FROM orders_deduplicated
WHERE order_status IN ('delivered', 'shipped')
