-- The revenue of all buyers.
-- uses: customer_summary
SELECT sum(total_revenue) AS total_revenue FROM customer_summary
