-- Frequent sets of categories, grown one category at a time.
-- uses: lines
WITH RECURSIVE held AS (
    SELECT DISTINCT order_id, product_category_name AS name
    FROM lines
    WHERE product_category_name IS NOT NULL
), total AS (
    SELECT count(DISTINCT order_id) FROM held
), sets (order_id, names) AS (
    SELECT DISTINCT order_id, []::VARCHAR[] FROM held
    UNION ALL
    SELECT order_id, list_append(names, name)
    FROM sets JOIN held USING (order_id)
    WHERE len(names) = 0 OR name > names[-1]
    QUALIFY count(*) OVER (PARTITION BY names, name) >= greatest(5, (FROM total) / 1000)
)
SELECT array_to_string(names, '|') AS categories, len(names)::INTEGER AS set_size,
       count(*) AS order_count, count(*) / (FROM total) AS support
FROM sets
WHERE len(names) > 0
GROUP BY names
