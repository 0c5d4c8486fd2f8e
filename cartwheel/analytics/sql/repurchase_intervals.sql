-- Each buyer's orders in sequence.
-- uses: lines
SELECT order_id, customer_unique_id, order_purchase_timestamp,
       row_number() OVER timeline AS order_no,
       lag(order_id) OVER timeline AS previous_order_id,
       (purchase_date - lag(purchase_date) OVER timeline)::INTEGER AS days_since_previous,
       customer_state <> lag(customer_state) OVER timeline AS state_changed
FROM (SELECT DISTINCT order_id, customer_unique_id, order_purchase_timestamp, purchase_date,
             customer_state
      FROM lines
      WHERE purchase_date IS NOT NULL)
WINDOW timeline AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
