WITH tx AS (${distinct_transactions})
SELECT now.transaction_id,
       count(past.tx_fraud) FILTER (past.tx_date >= now.tx_date - 8) AS labelled_1d,
       count(past.tx_fraud) FILTER (past.tx_date >= now.tx_date - 14) AS labelled_7d,
       count(past.tx_fraud) AS labelled_30d,
       coalesce(avg(past.tx_fraud) FILTER (past.tx_date >= now.tx_date - 8), 0) AS risk_1d,
       coalesce(avg(past.tx_fraud) FILTER (past.tx_date >= now.tx_date - 14), 0) AS risk_7d,
       coalesce(avg(past.tx_fraud), 0) AS risk_30d
FROM tx AS now
LEFT JOIN (FROM tx WHERE tx_fraud IN (0, 1)) AS past
  ON past.terminal_id = now.terminal_id AND past.tx_date BETWEEN now.tx_date - 37 AND now.tx_date - 8
WHERE now.terminal_id IS NOT NULL
GROUP BY now.transaction_id
