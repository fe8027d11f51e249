SELECT transaction_id, terminal_id, x_terminal_id, y_terminal_id FROM (${model_inputs})
