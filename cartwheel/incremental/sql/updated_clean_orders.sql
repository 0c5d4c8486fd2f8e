-- The delivered and shipped orders after all updates.
-- uses: updated_orders, readable_date
SELECT order_id, customer_id, order_status,
       CASE WHEN regexp_full_match(COLUMNS('^order.*_(timestamp|at|date)$'), (FROM readable_date))
            THEN try_cast(trim(COLUMNS('^order.*_(timestamp|at|date)$')) AS TIMESTAMP) END,
       last_update_id
FROM updated_orders
WHERE order_status IN ('delivered', 'shipped')
