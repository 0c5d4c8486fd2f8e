-- Returning buyers and their spending per month of first purchase.
-- uses: lines
WITH purchases AS (
    SELECT *, min(purchase_month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM lines
    WHERE purchase_month IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size
    FROM purchases GROUP BY ALL
), activity AS (
    SELECT cohort_month, date_diff('month', cohort_month, purchase_month)::INTEGER AS months_since,
           count(DISTINCT customer_unique_id) AS active_buyers, coalesce(sum(amount), 0) AS spent
    FROM purchases GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, active_buyers,
       active_buyers / cohort_size AS retention, spent::DOUBLE AS revenue,
       (sum(spent) OVER (PARTITION BY cohort_month ORDER BY months_since))::DOUBLE / cohort_size
           AS value_per_buyer
FROM activity JOIN sizes USING (cohort_month)
