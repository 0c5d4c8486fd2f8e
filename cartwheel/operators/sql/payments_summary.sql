-- Payments rolled up per order.
SELECT order_id,
       sum(payment_value)::DOUBLE AS total_payment_value,
       count(payment_sequential) AS payment_count,
       coalesce(list(payment_type ORDER BY payment_type) FILTER (payment_type IS NOT NULL), [])
           AS payment_types
FROM raw_payments
GROUP BY order_id
