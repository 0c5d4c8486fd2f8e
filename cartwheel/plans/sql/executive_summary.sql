-- The headline figures, one row per metric and rank.
-- uses: total_customers, total_revenue, top_categories, top_state, best_seller
WITH figures (metric, rank, label, value, total_orders) AS (
    SELECT 'total_customers', 1, NULL::VARCHAR, c.total_customers::DOUBLE, NULL::BIGINT
    FROM total_customers c
    UNION ALL
    SELECT 'total_revenue', 1, NULL, r.total_revenue, NULL FROM total_revenue r
    UNION ALL
    SELECT 'top_category',
           row_number() OVER (ORDER BY c.total_revenue DESC NULLS LAST, product_category_name),
           product_category_name, c.total_revenue, NULL
    FROM top_categories c
    UNION ALL
    SELECT 'top_state', 1, customer_state, total_orders, NULL FROM top_state
    UNION ALL
    SELECT 'best_seller', 1, seller_id, avg_review_score, total_orders FROM best_seller
)
SELECT metric, coalesce(rank, 1)::INTEGER AS rank, label, value, total_orders
FROM (VALUES ('total_customers'), ('total_revenue'), ('top_category'), ('top_state'),
             ('best_seller')) metrics (metric)
LEFT JOIN figures USING (metric)
