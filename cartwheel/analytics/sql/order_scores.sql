-- The reviews and mean score of each order.
SELECT order_id, count(*) AS reviews, avg(review_score) AS score
FROM raw_reviews
GROUP BY order_id
