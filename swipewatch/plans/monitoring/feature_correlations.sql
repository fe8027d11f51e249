WITH names AS (
    SELECT unnest(['tx_amount', 'x_customer_id', 'y_customer_id', 'mean_amount', 'std_amount', 'mean_nb_tx_per_day',
                   'x_terminal_id', 'y_terminal_id', 'tx_fraud']) AS name,
           unnest(range(1, 10)) AS place
), usable AS (
    SELECT [tx_amount, x_customer_id, y_customer_id, mean_amount, std_amount, mean_nb_tx_per_day,
            x_terminal_id, y_terminal_id, tx_fraud] AS v
    FROM (${model_inputs})
    WHERE is_usable
)
SELECT a.name AS name_a, b.name AS name_b, count(v) AS row_count,
       CASE WHEN min(v[a.place]) < max(v[a.place]) AND min(v[b.place]) < max(v[b.place])
            THEN corr(v[a.place], v[b.place]) END AS correlation
FROM names AS a JOIN names AS b ON a.name < b.name LEFT JOIN usable ON true
GROUP BY a.name, b.name
