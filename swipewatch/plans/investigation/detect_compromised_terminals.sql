WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY terminal_id ORDER BY tx_datetime, transaction_id)
              - row_number() OVER (PARTITION BY terminal_id, tx_fraud ORDER BY tx_datetime, transaction_id) AS run
    FROM (${covered_transactions})
    WHERE terminal_id IS NOT NULL AND tx_fraud IN (0, 1)
)
SELECT terminal_id, first(transaction_id ORDER BY tx_datetime, transaction_id) AS first_transaction_id,
       min(tx_datetime) AS first_at, max(tx_datetime) AS last_at, count(*) AS frauds,
       count(DISTINCT customer_id) AS customers, first(is_covered ORDER BY tx_datetime) AS reported
FROM numbered
WHERE tx_fraud = 1
GROUP BY terminal_id, run
HAVING frauds >= 5
