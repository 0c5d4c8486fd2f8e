-- Established sellers ranked by review score.
-- uses: seller_summary
SELECT seller_id, seller_state, total_orders, avg_review_score,
       rank() OVER (ORDER BY avg_review_score DESC) AS overall_rank,
       rank() OVER (PARTITION BY seller_state ORDER BY avg_review_score DESC) AS state_rank,
       cume_dist() OVER (ORDER BY avg_review_score) AS percentile
FROM seller_summary
WHERE seller_id IS NOT NULL AND total_orders >= 10 AND avg_review_score IS NOT NULL
