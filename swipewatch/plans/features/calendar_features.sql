SELECT transaction_id, day_of_week, hour FROM (${model_inputs})
