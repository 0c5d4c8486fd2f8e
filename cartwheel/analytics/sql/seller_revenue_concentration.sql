-- Sellers ranked by revenue, with their cumulative share and class.
-- uses: lines
WITH ranked AS (
    SELECT seller_id, sum(amount) AS sold, row_number() OVER ranking AS rank,
           sum(sum(amount)) OVER ranking AS so_far, sum(sum(amount)) OVER () AS total
    FROM lines
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id
    HAVING sum(amount) > 0
    WINDOW ranking AS (ORDER BY sum(amount) DESC, seller_id)
)
SELECT seller_id, sold::DOUBLE AS revenue, rank, revenue / total AS revenue_share,
       so_far::DOUBLE / total AS cumulative_share,
       CASE WHEN so_far - sold < total * 0.80 THEN 'A'
            WHEN so_far - sold < total * 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
