-- Items priced more than three times above or below their product's median.
SELECT order_id, order_item_id, product_id, seller_id, price, middle::DOUBLE AS median_price,
       priced_rows,
       CASE WHEN price > 3 * middle THEN 'high' WHEN 3 * price < middle THEN 'low' END AS direction
FROM raw_order_items
JOIN (SELECT product_id, count(*) AS priced_rows, median(price::DECIMAL(18, 4)) AS middle
      FROM raw_order_items
      WHERE price > 0
      GROUP BY product_id) USING (product_id)
WHERE priced_rows >= 5 AND direction IS NOT NULL
