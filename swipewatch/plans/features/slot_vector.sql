-- An expression for the 38 slots of a row's ten inputs.
[(hour = code)::DOUBLE FOR code IN range(23)]
|| [(day_of_week = code)::DOUBLE FOR code IN range(7)]
|| [tx_amount, x_customer_id, y_customer_id, mean_amount, std_amount, mean_nb_tx_per_day, x_terminal_id, y_terminal_id]
