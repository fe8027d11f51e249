SELECT transaction_id, ${slot_vector} AS features FROM (${model_inputs}) WHERE is_scorable
