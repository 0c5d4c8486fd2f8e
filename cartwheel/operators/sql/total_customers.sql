-- Customers counted once per place, and once per buyer.
-- uses: customer_summary
SELECT count(*) AS total_customers, count(DISTINCT customer_id) AS distinct_buyers
FROM customer_summary
