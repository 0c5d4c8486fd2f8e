-- Buyers, orders and revenue per customer city, with its spellings merged.
-- uses: lines, city_spelling_map
SELECT customer_state, canonical_city AS customer_city,
       count(DISTINCT customer_unique_id) AS buyers, count(DISTINCT order_id) AS total_orders,
       sum(amount)::DOUBLE AS total_revenue
FROM lines
LEFT JOIN city_spelling_map ON state IS NOT DISTINCT FROM customer_state AND city = customer_city
GROUP BY customer_state, canonical_city
