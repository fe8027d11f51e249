WITH checked AS (
    SELECT *, [request_id, record_no] AS row_key, (${current_model}) AS model_id
    FROM (${validate_records})
    WHERE record_no >= 0
), to_score AS (FROM checked WHERE verdict = 'ok')
SELECT request_id, record_no, verdict = 'ok' AS accepted, checked.model_id, probability,
       (probability > 0.5)::DOUBLE AS prediction
FROM checked LEFT JOIN (${forest_scores}) USING (row_key)
