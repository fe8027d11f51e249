WITH to_score AS (
    SELECT * REPLACE (probe::DOUBLE AS tx_amount, [probe, transaction_id] AS row_key)
    FROM (${current_inputs}), range(20, 421, 40) AS probes(probe)
)
SELECT row_key[1]::INT AS probe_amount, count(*) AS transactions, avg(probability) AS mean_probability,
       count(*) FILTER (probability > 0.5) AS alerts
FROM (${forest_scores})
GROUP BY ALL
