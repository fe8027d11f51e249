WITH curve AS (
    SELECT DISTINCT run_id, split_name, fraud_score AS threshold,
           count(*) OVER from_top AS alerts,
           (sum(tx_fraud) OVER from_top)::BIGINT AS caught,
           sum(tx_fraud) OVER (PARTITION BY run_id, split_name) AS frauds
    FROM (${labelled_scores})
    WINDOW from_top AS (PARTITION BY run_id, split_name ORDER BY fraud_score DESC)
)
SELECT * EXCLUDE (frauds), caught / alerts AS alert_precision, caught / nullif(frauds, 0) AS alert_recall,
       row_number() OVER (
           PARTITION BY run_id, split_name ORDER BY 2 * caught / (alerts + frauds) DESC, threshold DESC
       ) = 1 AS is_best_f1
FROM curve
