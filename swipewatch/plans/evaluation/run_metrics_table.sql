SELECT run_id, split_name, split_name || '_areaUnderPR' AS metric_name,
       ${confusion_counts}, ${hard_pr_area} AS area_under_pr
FROM (SELECT *, fraud_score > 0.5 AS is_alert FROM (${labelled_scores}))
GROUP BY run_id, split_name
