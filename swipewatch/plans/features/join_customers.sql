SELECT transaction_id, customer_id, x_customer_id, y_customer_id, mean_amount, std_amount, mean_nb_tx_per_day
FROM (${model_inputs})
