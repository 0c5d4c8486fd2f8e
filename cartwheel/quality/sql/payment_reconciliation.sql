-- Orders whose payments do not match their items.
-- uses: orders_deduplicated
WITH due AS (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS due,
           bool_or(price IS NULL OR freight_value IS NULL) AS unpriced
    FROM raw_order_items GROUP BY order_id
), paid AS (
    SELECT order_id, sum(coalesce(payment_value, 0)) AS paid,
           bool_or(payment_value IS NULL) AS unvalued
    FROM raw_payments GROUP BY order_id
)
SELECT order_id, order_status, due::DOUBLE AS amount_due, paid::DOUBLE AS amount_paid,
       (paid - due)::DOUBLE AS difference,
       CASE WHEN due IS NULL THEN 'no_items'
            WHEN paid IS NULL THEN 'no_payments'
            WHEN unpriced OR unvalued THEN 'incomplete'
            WHEN paid - due > 0.01 THEN 'overpaid'
            WHEN paid - due < -0.01 THEN 'underpaid'
       END AS verdict
FROM (SELECT * FROM due FULL JOIN paid USING (order_id))
LEFT JOIN orders_deduplicated USING (order_id)
WHERE verdict IS NOT NULL
