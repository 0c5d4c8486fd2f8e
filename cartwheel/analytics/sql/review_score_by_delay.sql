-- Review scores by how late the order came.
-- uses: orders_clean, order_scores
SELECT CASE WHEN delay IS NULL THEN 'unknown'
            WHEN delay < 0 THEN 'early' WHEN delay = 0 THEN 'on_day'
            WHEN delay < 4 THEN 'late_1_3' WHEN delay < 8 THEN 'late_4_7' ELSE 'late_8_plus'
       END AS delay_band,
       count(*) AS order_count, count(score) AS reviewed_orders, avg(score) AS avg_review_score,
       avg((score <= 2)::INTEGER) AS low_score_share
FROM (SELECT order_id,
             order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS delay
      FROM orders_clean)
LEFT JOIN order_scores USING (order_id)
GROUP BY 1
