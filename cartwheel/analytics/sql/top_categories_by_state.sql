-- The three categories with the most revenue in each customer state.
-- uses: lines
SELECT customer_state,
       (row_number() OVER (PARTITION BY customer_state ORDER BY sum(amount) DESC, category))::INT
           AS rank,
       category,
       sum(amount)::DOUBLE AS revenue,
       count(DISTINCT order_id) AS total_orders,
       revenue / nullif(sum(sum(amount)) OVER (PARTITION BY customer_state), 0) AS state_share
FROM lines
WHERE amount IS NOT NULL
GROUP BY customer_state, category
QUALIFY rank <= 3
