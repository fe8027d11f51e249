WITH to_score AS (${current_inputs})
SELECT row_key AS transaction_id, model_id, leaf_nodes, probability, (probability > 0.5)::DOUBLE AS prediction
FROM (${forest_scores})
