-- Orders that were not resolved within seven days of approval.
SELECT order_id,
       min(updated_at) FILTER (order_status = 'approved') AS approved_at,
       approved_at + INTERVAL 168 HOUR AS deadline,
       min(updated_at) FILTER (order_status IN ('shipped', 'delivered', 'canceled', 'unavailable'))
           AS resolved_at
FROM order_updates
GROUP BY order_id
HAVING deadline < (SELECT max(updated_at) FROM order_updates)
   AND (resolved_at IS NULL OR resolved_at > deadline)
