-- How much counting lines once per review overstates each seller's revenue.
-- uses: lines
SELECT seller_id,
       count(*) AS line_count,
       sum(factor)::BIGINT AS joined_rows,
       count(DISTINCT order_id) FILTER (factor > 1) AS affected_orders,
       sum(coalesce(amount, 0))::DOUBLE AS true_revenue,
       sum(coalesce(amount, 0) * factor)::DOUBLE AS reported_revenue,
       reported_revenue / nullif(true_revenue, 0) AS inflation
FROM (SELECT *, greatest(1, (SELECT count(*) FROM raw_reviews r WHERE r.order_id = l.order_id))
                AS factor
      FROM lines l)
GROUP BY seller_id
HAVING max(factor) > 1
