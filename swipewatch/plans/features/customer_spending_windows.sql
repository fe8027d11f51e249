WITH tx AS (${distinct_transactions})
SELECT now.transaction_id,
       count(*) FILTER (past.tx_datetime > now.tx_datetime - INTERVAL 1 DAY) AS count_1d,
       count(*) FILTER (past.tx_datetime > now.tx_datetime - INTERVAL 7 DAY) AS count_7d,
       count(*) AS count_30d,
       avg(past.finite_amount) FILTER (past.tx_datetime > now.tx_datetime - INTERVAL 1 DAY) AS mean_amount_1d,
       avg(past.finite_amount) FILTER (past.tx_datetime > now.tx_datetime - INTERVAL 7 DAY) AS mean_amount_7d,
       avg(past.finite_amount) AS mean_amount_30d
FROM tx AS now
JOIN tx AS past
  ON past.customer_id = now.customer_id
 AND past.tx_datetime <= now.tx_datetime
 AND past.tx_datetime > now.tx_datetime - INTERVAL 30 DAY
GROUP BY now.transaction_id
