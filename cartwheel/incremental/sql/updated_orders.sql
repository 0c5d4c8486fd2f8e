-- Every order in its latest version.
-- uses: orders_deduplicated
SELECT *
FROM (SELECT * EXCLUDE (copies, versions) FROM orders_deduplicated
      UNION ALL BY NAME
      SELECT * EXCLUDE (update_id, updated_at, received_at),
             update_id AS last_update_id, updated_at AS last_updated_at
      FROM order_updates
      WHERE customer_id IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY last_updated_at DESC NULLS LAST, last_update_id DESC) = 1
