WITH to_score AS (
    SELECT *, transaction_id AS row_key,
           (SELECT arg_max(model_id, (published_at, model_id)) FROM model_releases
            WHERE published_at <= tx_datetime) AS model_id
    FROM (${model_inputs})
    WHERE is_scorable
)
SELECT transaction_id, to_score.model_id, probability, (probability > 0.5)::DOUBLE AS prediction
FROM to_score LEFT JOIN (${forest_scores}) USING (row_key)
