-- Products grouped by chains of at least two shared orders; labels spread until none improves.
-- uses: shared_orders
WITH RECURSIVE links AS (
    SELECT product_id, partner_id FROM shared_orders WHERE pair_orders >= 2
), family (product_id, family_id) USING KEY (product_id) AS (
    SELECT DISTINCT product_id, product_id FROM basket_members
    UNION ALL
    SELECT partner_id, min(changed.family_id)
    FROM family changed
    JOIN links ON links.product_id = changed.product_id
    JOIN recurring.family held ON held.product_id = partner_id
    WHERE changed.family_id < held.family_id
    GROUP BY partner_id
)
SELECT product_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size,
       (SELECT count(*) FROM links WHERE links.product_id = family.product_id) AS link_count
FROM family
