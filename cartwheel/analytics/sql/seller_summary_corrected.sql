-- Each seller, with reviews averaged per order first.
-- uses: lines, order_scores
SELECT seller_id, seller_city, seller_state, count(*) AS total_orders,
       sum(share)::DOUBLE AS total_revenue, count(score) AS reviewed_orders,
       avg(score) AS avg_review_score
FROM (SELECT order_id, seller_id, seller_city, seller_state, sum(amount) AS share
      FROM lines
      GROUP BY ALL)
LEFT JOIN order_scores USING (order_id)
GROUP BY seller_id, seller_city, seller_state
