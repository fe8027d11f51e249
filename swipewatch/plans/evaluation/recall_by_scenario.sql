SELECT run_id, split_name, coalesce(tx_fraud_scenario, -1) AS scenario,
       count(*) AS frauds,
       count(*) FILTER (fraud_score > 0.5) AS caught,
       caught / frauds AS fraud_recall,
       coalesce(sum(finite_amount) FILTER (fraud_score > 0.5), 0) AS caught_amount,
       coalesce(sum(finite_amount) FILTER (fraud_score <= 0.5), 0) AS missed_amount
FROM (${labelled_scores})
WHERE tx_fraud = 1
GROUP BY 1, 2, 3
