-- A select list that turns a row's ten inputs into ten rows of input_name and value.
unnest(['tx_amount', 'x_customer_id', 'y_customer_id', 'mean_amount', 'std_amount', 'mean_nb_tx_per_day',
        'x_terminal_id', 'y_terminal_id', 'day_of_week', 'hour']) AS input_name,
unnest([tx_amount, x_customer_id, y_customer_id, mean_amount, std_amount, mean_nb_tx_per_day,
        x_terminal_id, y_terminal_id, day_of_week, hour]) AS value
