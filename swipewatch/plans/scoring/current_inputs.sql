-- The scorable transactions, to be scored by the current model.
SELECT *, transaction_id AS row_key, (${current_model}) AS model_id FROM (${model_inputs}) WHERE is_scorable
