-- Each spelling of a city with the usual one in its state.
WITH spellings AS (
    SELECT state, city, count(*) AS row_count,
           trim(regexp_replace(lower(strip_accents(city)), '[ \t\n\v\f\r]+', ' ', 'g'), ' ')
               AS city_key
    FROM (SELECT customer_state AS state, customer_city AS city FROM raw_customers
          UNION ALL
          SELECT seller_state, seller_city FROM raw_sellers)
    WHERE city IS NOT NULL
    GROUP BY state, city
)
SELECT state, city, city_key,
       first_value(city) OVER (PARTITION BY state, city_key ORDER BY row_count DESC, city)
           AS canonical_city,
       row_count,
       count(*) OVER (PARTITION BY state, city_key) AS spellings
FROM spellings
