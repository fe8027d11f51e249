WITH logged AS (
    SELECT DISTINCT *, CASE WHEN fraud_score BETWEEN 0 AND 1 THEN fraud_score > 0.5 END AS is_alert FROM run_scores
)
SELECT run_id, scored_at::DATE AS score_date, count(*) AS scores,
       count(*) FILTER (is_alert IS NULL) AS bad_scores,
       count(*) FILTER (is_alert) AS alerts,
       count(is_alert) FILTER (coalesce(tx_fraud, -1) NOT IN (0, 1)) AS pending,
       ${confusion_counts}
FROM logged LEFT JOIN (${distinct_transactions}) USING (transaction_id)
GROUP BY ALL
