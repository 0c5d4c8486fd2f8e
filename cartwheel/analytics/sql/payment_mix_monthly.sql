-- Value per payment method, split payments and installments per month.
-- uses: orders_clean
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
       coalesce(sum(payment_value) FILTER (payment_type = 'credit_card'), 0)::DOUBLE
           AS credit_card_value,
       coalesce(sum(payment_value) FILTER (payment_type = 'bank_slip'), 0)::DOUBLE
           AS bank_slip_value,
       coalesce(sum(payment_value) FILTER (payment_type = 'debit_card'), 0)::DOUBLE
           AS debit_card_value,
       coalesce(sum(payment_value) FILTER (payment_type = 'voucher'), 0)::DOUBLE AS voucher_value,
       coalesce(sum(payment_value) FILTER (coalesce(payment_type, '') NOT IN (
           'credit_card', 'bank_slip', 'debit_card', 'voucher')), 0)::DOUBLE AS other_value,
       count(DISTINCT order_id) AS paid_orders,
       count(DISTINCT order_id) FILTER (methods > 1) AS split_orders,
       avg(payment_installments) FILTER (payment_type = 'credit_card' AND payment_installments >= 1)
           AS avg_card_installments
FROM (SELECT *, count(DISTINCT payment_type) OVER (PARTITION BY order_id) AS methods
      FROM raw_payments)
JOIN orders_clean USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1
