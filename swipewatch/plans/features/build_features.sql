SELECT transaction_id, batch_start, tx_amount, tx_fraud, x_customer_id, y_customer_id, mean_amount, std_amount,
       mean_nb_tx_per_day, x_terminal_id, y_terminal_id, day_of_week, hour
FROM (${model_inputs})
