SELECT batch_name, transaction_id, date_trunc('second', tx_datetime) AS tx_datetime, customer_id, terminal_id,
       finite_amount AS tx_amount, tx_time_seconds,
       tx_time_days::BIGINT AS tx_time_days, tx_fraud::BIGINT AS tx_fraud,
       tx_fraud_scenario::BIGINT AS tx_fraud_scenario
FROM (${distinct_transactions}) JOIN (${batch_span}) USING (batch_start)
