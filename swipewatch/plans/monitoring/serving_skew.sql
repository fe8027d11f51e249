WITH sides AS (
    SELECT 1 AS train, 0 AS serving, ${named_input_values} FROM (${model_inputs}) WHERE is_usable
    UNION ALL
    SELECT 0, (verdict IS NOT NULL)::INT, ${named_input_values}
    FROM (SELECT 'ok' AS wanted) LEFT JOIN (${validate_records}) ON verdict = wanted
), gaps AS (
    SELECT *, abs(sum(train) OVER up_to / nullif(sum(train) OVER whole, 0)
                  - sum(serving) OVER up_to / nullif(sum(serving) OVER whole, 0)) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY input_name), up_to AS (PARTITION BY input_name ORDER BY value)
)
SELECT input_name, sum(train)::BIGINT AS train_count, sum(serving)::BIGINT AS serving_count,
       avg(value) FILTER (train = 1) AS train_mean, avg(value) FILTER (serving = 1) AS serving_mean,
       max(gap) AS ks_distance
FROM gaps
GROUP BY input_name
