-- For each product, the five products most often in the same order.
-- uses: shared_orders
WITH holding AS (SELECT product_id, count(*) AS baskets FROM basket_members GROUP BY ALL)
SELECT s.product_id,
       (row_number() OVER (PARTITION BY s.product_id ORDER BY pair_orders DESC, partner_id))::INT
           AS rank,
       partner_id, pair_orders, pair_orders / own.baskets AS confidence,
       confidence * (SELECT count(DISTINCT order_id) FROM basket_members) / other.baskets AS lift
FROM shared_orders s
JOIN holding own ON own.product_id = s.product_id
JOIN holding other ON other.product_id = s.partner_id
WHERE pair_orders >= 2
QUALIFY rank <= 5
