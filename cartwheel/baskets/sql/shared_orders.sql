-- The number of orders that two different products share.
-- uses: basket_members
SELECT a.product_id, b.product_id AS partner_id, count(*) AS pair_orders
FROM basket_members a JOIN basket_members b USING (order_id)
WHERE a.product_id <> b.product_id
GROUP BY ALL
