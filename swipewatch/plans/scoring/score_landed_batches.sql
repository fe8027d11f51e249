WITH features AS MATERIALIZED (
    SELECT *, (${current_model}) AS model_id, row_number() OVER () AS row_key FROM (${process_landed_batches})
), to_score AS (
    FROM features WHERE COLUMNS(* EXCLUDE (batch_name, tx_fraud)) IS NOT NULL
)
SELECT features.* EXCLUDE (row_key), probability, (probability > 0.5)::DOUBLE AS prediction
FROM features LEFT JOIN (${forest_scores}) AS scores ON scores.row_key = features.row_key
