WITH inputs AS (SELECT tx_fraud, ${named_input_values} FROM (${model_inputs}))
SELECT CASE tx_fraud WHEN 1 THEN 'fraud' WHEN 0 THEN 'genuine' ELSE 'unlabelled' END AS label_group, input_name,
       count(number) AS value_count, count(*) - count(number) AS missing_count,
       avg(number) AS mean_value, stddev_samp(number) AS std_value, min(number) AS min_value, max(number) AS max_value
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS number FROM inputs)
GROUP BY ALL
