-- Completeness, cardinality, range and most frequent value of every raw column.
WITH declared (table_name, column_name, kind) AS (
    SELECT 'raw_orders', column_name, column_type FROM (DESCRIBE raw_orders)
    UNION ALL SELECT 'raw_order_items', column_name, column_type FROM (DESCRIBE raw_order_items)
    UNION ALL SELECT 'raw_customers', column_name, column_type FROM (DESCRIBE raw_customers)
    UNION ALL SELECT 'raw_products', column_name, column_type FROM (DESCRIBE raw_products)
    UNION ALL SELECT 'raw_sellers', column_name, column_type FROM (DESCRIBE raw_sellers)
    UNION ALL SELECT 'raw_payments', column_name, column_type FROM (DESCRIBE raw_payments)
    UNION ALL SELECT 'raw_reviews', column_name, column_type FROM (DESCRIBE raw_reviews)
), cells (table_name, column_name, cell) AS (
    SELECT 'raw_orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_items)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_sellers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_sellers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_payments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_payments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_reviews', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_reviews)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT table_name, column_name, cell, coalesce(times, 0) AS times,
           if(kind = 'TIMESTAMP', split_part(cell, '.', 1), cell) AS shown,
           if(kind IN ('VARCHAR', 'TIMESTAMP'), NULL, try_cast(cell AS DECIMAL(18, 2))) AS number
    FROM declared
    LEFT JOIN (SELECT *, count(*) AS times FROM cells GROUP BY ALL) USING (table_name, column_name)
)
SELECT table_name, column_name,
       sum(times)::BIGINT AS row_count,
       sum(if(cell IS NULL, times, 0))::BIGINT AS null_count,
       count(cell) AS distinct_count,
       any_value(shown ORDER BY number, cell) AS min_value,
       any_value(shown ORDER BY number DESC, cell DESC) AS max_value,
       any_value(shown ORDER BY times DESC, number, cell) AS top_value,
       max(if(cell IS NULL, 0, times)) AS top_count
FROM counted
GROUP BY table_name, column_name
