SELECT line_id, batch_name, verdict, transaction_id, tx_datetime, customer_id, terminal_id, tx_amount,
       tx_time_seconds, tx_time_days, tx_fraud, tx_fraud_scenario
FROM (${typed_lines})
WHERE file_name = 'transactions.csv'
