-- Lines, payments and reviews at one row per order.
-- uses: lines, payments_summary, order_scores
SELECT o.*, total_payment_value, coalesce(payment_count, 0) AS payment_count,
       coalesce(reviews, 0) AS review_count, score AS avg_review_score
FROM (SELECT order_id, customer_unique_id, customer_state, order_purchase_timestamp,
             count(*) AS line_count, count(DISTINCT seller_id) AS seller_count,
             sum(amount)::DOUBLE AS revenue
      FROM lines
      GROUP BY ALL) o
LEFT JOIN payments_summary USING (order_id)
LEFT JOIN order_scores USING (order_id)
