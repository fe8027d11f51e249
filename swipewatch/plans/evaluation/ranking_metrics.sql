WITH ranked AS (
    SELECT *, avg(tx_fraud) OVER (run ORDER BY fraud_score DESC) AS share_at_or_above,
           (rank() OVER (run ORDER BY fraud_score) + count(*) OVER (run ORDER BY fraud_score)) / 2 AS mid_rank
    FROM (${labelled_scores})
    WINDOW run AS (PARTITION BY run_id, split_name)
)
SELECT run_id, split_name, count(*) AS scores, sum(tx_fraud)::BIGINT AS frauds,
       (sum(mid_rank * tx_fraud) - frauds * (frauds + 1) / 2) / nullif(frauds * (scores - frauds), 0) AS roc_area,
       avg(share_at_or_above) FILTER (tx_fraud = 1) AS average_precision,
       avg(pow(fraud_score - tx_fraud, 2)) AS brier
FROM ranked
GROUP BY run_id, split_name
