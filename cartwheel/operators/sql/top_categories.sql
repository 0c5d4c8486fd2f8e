-- The three categories with the most revenue.
-- uses: product_summary
SELECT product_category_name, total_revenue
FROM product_summary
ORDER BY total_revenue DESC NULLS LAST, product_category_name
LIMIT 3
