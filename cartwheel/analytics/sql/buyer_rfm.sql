-- Every buyer scored from 1 to 5 on recency, frequency and spending.
-- uses: lines
SELECT customer_unique_id, recency_days, frequency, spent::DOUBLE AS monetary,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
           AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (SELECT customer_unique_id,
             ((SELECT max(purchase_date) FROM lines) - max(purchase_date))::INTEGER AS recency_days,
             count(DISTINCT order_id) AS frequency, coalesce(sum(amount), 0) AS spent
      FROM lines
      WHERE purchase_date IS NOT NULL
      GROUP BY customer_unique_id)
