-- The checked lines with the columns of all three files.
SELECT * EXCLUDE (field),
       field['TRANSACTION_ID']::BIGINT AS transaction_id,
       field['TX_DATETIME']::TIMESTAMP AS tx_datetime,
       field['CUSTOMER_ID']::BIGINT AS customer_id,
       field['TERMINAL_ID']::BIGINT AS terminal_id,
       field['TX_AMOUNT']::DOUBLE AS tx_amount,
       field['TX_TIME_SECONDS']::BIGINT AS tx_time_seconds,
       field['TX_TIME_DAYS']::BIGINT AS tx_time_days,
       field['TX_FRAUD']::BIGINT AS tx_fraud,
       field['TX_FRAUD_SCENARIO']::BIGINT AS tx_fraud_scenario,
       field['x_customer_id']::DOUBLE AS x_customer_id,
       field['y_customer_id']::DOUBLE AS y_customer_id,
       field['mean_amount']::DOUBLE AS mean_amount,
       field['std_amount']::DOUBLE AS std_amount,
       field['mean_nb_tx_per_day']::DOUBLE AS mean_nb_tx_per_day,
       field['available_terminals']::BIGINT[] AS available_terminals,
       field['nb_terminals']::BIGINT AS nb_terminals,
       field['x_terminal_id']::DOUBLE AS x_terminal_id,
       field['y_terminal_id']::DOUBLE AS y_terminal_id
FROM (${checked_lines})
