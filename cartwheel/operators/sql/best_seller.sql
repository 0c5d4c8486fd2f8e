-- The best-rated seller with at least ten orders.
-- uses: seller_summary
SELECT seller_id, avg_review_score, total_orders
FROM seller_summary
WHERE total_orders >= 10
ORDER BY avg_review_score DESC NULLS LAST, seller_id NULLS LAST
LIMIT 1
