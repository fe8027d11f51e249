WITH last_two AS (
    SELECT model_id, row_number() OVER (ORDER BY published_at DESC, model_id DESC) AS age
    FROM model_releases
    QUALIFY age <= 2
), to_score AS (SELECT *, transaction_id AS row_key FROM (${model_inputs}), last_two WHERE is_scorable)
SELECT transaction_id,
       any_value(probability) FILTER (age = 2) AS previous_probability,
       any_value(probability) FILTER (age = 1) AS current_probability,
       CASE tx_fraud WHEN (current_probability > 0.5)::INT THEN 'fixed'
                     WHEN (previous_probability > 0.5)::INT THEN 'broken'
                     ELSE 'unlabelled' END AS effect
FROM to_score JOIN (${forest_scores}) USING (row_key, model_id)
GROUP BY transaction_id, tx_fraud
HAVING (previous_probability > 0.5) <> (current_probability > 0.5)
