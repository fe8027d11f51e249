WITH to_score AS (SELECT *, transaction_id AS row_key FROM (${model_inputs}), model_releases WHERE is_usable)
SELECT model_id, batch_start, ${confusion_counts}, ${hard_pr_area} AS area_under_pr,
       avg(pow(probability - tx_fraud, 2)) AS brier
FROM to_score JOIN (SELECT *, probability > 0.5 AS is_alert FROM (${forest_scores})) USING (row_key, model_id)
GROUP BY model_id, batch_start
