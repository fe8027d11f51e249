WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT customer_id, tx_datetime
    FROM (${score_transactions}) JOIN (${distinct_transactions}) USING (transaction_id)
    WHERE prediction = 1
), blocks AS (
    SELECT customer_id, min(tx_datetime) AS blocked_at FROM alerts GROUP BY customer_id
    UNION ALL
    SELECT customer_id, min(tx_datetime) FROM blocks JOIN alerts USING (customer_id)
    WHERE tx_datetime >= blocked_at + INTERVAL 14 DAY
    GROUP BY customer_id
)
SELECT customer_id, blocked_at, count(*) AS declined,
       count(*) FILTER (tx_fraud = 1) AS frauds_stopped,
       count(*) FILTER (tx_fraud = 0) AS genuine_declined,
       coalesce(sum(finite_amount) FILTER (tx_fraud = 1), 0) AS fraud_amount,
       coalesce(sum(finite_amount) FILTER (tx_fraud = 0), 0) AS genuine_amount
FROM blocks JOIN (${distinct_transactions}) USING (customer_id)
WHERE tx_datetime >= blocked_at AND tx_datetime < blocked_at + INTERVAL 14 DAY
GROUP BY customer_id, blocked_at
