-- Each order's payments split among its sellers by largest remainder.
-- uses: lines
WITH due AS (
    SELECT order_id, seller_id, (sum(amount) * 100)::BIGINT AS due_cents FROM lines GROUP BY ALL
), paid AS (
    SELECT order_id, (sum(payment_value) * 100)::BIGINT AS paid_cents FROM raw_payments GROUP BY ALL
), shares AS (
    SELECT *, sum(due_cents) OVER (PARTITION BY order_id) AS order_due,
           paid_cents::HUGEINT * due_cents // order_due AS whole,
           paid_cents::HUGEINT * due_cents - whole * order_due AS remainder
    FROM due JOIN paid USING (order_id)
    WHERE due_cents > 0 AND paid_cents > 0
)
SELECT order_id, seller_id, due_cents, paid_cents,
       (whole + if(row_number() OVER (PARTITION BY order_id ORDER BY remainder DESC, seller_id)
                   <= paid_cents - sum(whole) OVER (PARTITION BY order_id), 1, 0))::BIGINT
           AS allocated_cents
FROM shares
