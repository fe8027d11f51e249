WITH releases AS (
    SELECT *, lead(published_at) OVER (ORDER BY published_at, model_id) AS replaced_at FROM model_releases
), live AS (
    SELECT model_id, count(*) AS live_rows, ${confusion_counts}, ${hard_pr_area} AS live_area
    FROM (SELECT *, probability > 0.5 AS is_alert FROM (${replay_with_live_model}))
    JOIN (${distinct_transactions}) USING (transaction_id)
    WHERE tx_fraud IN (0, 1)
    GROUP BY model_id
)
SELECT 'trial' AS run_kind, run_id, NULL::VARCHAR AS run_name,
       max(area_under_pr) FILTER (split_name = 'train') AS train_area,
       max(area_under_pr) FILTER (split_name = 'valid') AS valid_area,
       NULL::TIMESTAMP AS published_at, NULL::TIMESTAMP AS replaced_at, false AS is_current,
       NULL::BIGINT AS live_rows, NULL::DOUBLE AS live_area
FROM (SELECT DISTINCT run_id FROM run_scores) LEFT JOIN (${run_metrics_table}) USING (run_id)
GROUP BY run_id
UNION ALL
SELECT 'release', model_id, run_name, NULL, NULL, published_at, replaced_at, replaced_at IS NULL,
       coalesce(live_rows, 0), live_area
FROM releases LEFT JOIN live USING (model_id)
