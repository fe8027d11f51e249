SELECT batch_start, batch_start + 7 AS next_start, batch_name, count(*) AS transactions,
       count(*) FILTER (tx_fraud = 1) AS frauds, coalesce(sum(finite_amount), 0) AS amount_sum
FROM (${distinct_transactions}) JOIN (${batch_span}) USING (batch_start)
GROUP BY batch_start, batch_name
