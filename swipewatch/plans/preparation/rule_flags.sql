-- The columns of label_frauds that involve no random pick.
SELECT purchase_id,
       greatest(amount.tx_fraud_scenario, terminal.tx_fraud_scenario) AS base_scenario,
       count(window_start)::INT AS pool_count
FROM (${label_amount_threshold}) AS amount
JOIN (${label_compromised_terminals}) AS terminal USING (purchase_id)
LEFT JOIN (${compromised_customer_window}) USING (purchase_id)
GROUP BY ALL
