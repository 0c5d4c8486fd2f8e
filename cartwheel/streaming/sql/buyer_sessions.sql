-- Each buyer's purchases grouped into sessions by pauses of more than 30 minutes.
-- uses: readable_date
WITH purchases AS (
    SELECT DISTINCT order_id, customer_unique_id,
           try_cast(trim(order_purchase_timestamp) AS TIMESTAMP) AS bought_at
    FROM raw_orders JOIN raw_customers USING (customer_id)
    WHERE order_id IS NOT NULL AND bought_at IS NOT NULL
      AND regexp_full_match(order_purchase_timestamp, (FROM readable_date))
), pauses AS (
    SELECT *, bought_at > lag(bought_at) OVER (PARTITION BY customer_unique_id ORDER BY bought_at)
                          + INTERVAL 30 MINUTE AS paused
    FROM purchases
), numbered AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY customer_unique_id ORDER BY bought_at)
              AS session_no
    FROM pauses
)
SELECT customer_unique_id, min(bought_at) AS session_start, max(bought_at) AS last_purchase,
       count(DISTINCT order_id) AS order_count
FROM numbered
GROUP BY customer_unique_id, session_no
