SELECT transaction_id,
       [(hour = code)::DOUBLE FOR code IN range(23)] AS hour_encoded,
       [(day_of_week = code)::DOUBLE FOR code IN range(7)] AS day_of_week_encoded
FROM (${model_inputs})
