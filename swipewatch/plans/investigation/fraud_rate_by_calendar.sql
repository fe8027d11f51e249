SELECT coalesce(day_of_week, -1) AS day_of_week, coalesce(hour, -1) AS hour,
       count(*) AS transactions, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (tx_fraud IN (0, 1)) AS labelled, count(*) FILTER (tx_fraud = 1) AS frauds,
       frauds / nullif(labelled, 0) AS fraud_rate,
       coalesce(sum(finite_amount) FILTER (tx_fraud = 1), 0) AS fraud_amount
FROM (${model_inputs}) AS tx
GROUP BY CUBE (tx.day_of_week, tx.hour)
HAVING transactions > 0
