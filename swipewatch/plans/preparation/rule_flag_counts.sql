-- The columns of fraud_scenario_counts that involve no random pick.
SELECT start_date,
       count(*) AS purchases,
       count(*) FILTER (tx_fraud = 1) AS by_amount,
       count(*) FILTER (tx_fraud = 0 AND base_scenario = 2) AS by_terminal,
       count(*) FILTER (base_scenario = 0 AND pool_count > 0) AS pooled_only
FROM (SELECT DISTINCT purchase_id, start_date FROM raw_purchases)
JOIN (${rule_flags}) USING (purchase_id)
JOIN (${label_amount_threshold}) USING (purchase_id)
GROUP BY start_date
