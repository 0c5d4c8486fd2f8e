-- Each line with the scores of its order and the number of reviews that gave them.
-- uses: lines
SELECT * EXCLUDE (line_no)
FROM (SELECT line_no, order_id, order_item_id, product_id, seller_id, customer_unique_id,
             amount AS revenue, review_score, count(*) AS pair_count
      FROM (SELECT *, row_number() OVER () AS line_no FROM lines)
      LEFT JOIN raw_reviews USING (order_id)
      GROUP BY ALL)
