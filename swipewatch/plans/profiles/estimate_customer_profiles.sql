WITH tx AS (${distinct_transactions})
SELECT customer_id,
       count(*) AS transactions,
       median(x_terminal_id) AS x_customer_id,
       median(y_terminal_id) AS y_customer_id,
       avg(finite_amount) AS mean_amount,
       stddev_samp(finite_amount) AS std_amount,
       count(*) / (SELECT max(tx_date) - min(tx_date) + 1 FROM tx) AS mean_nb_tx_per_day
FROM tx
LEFT JOIN (FROM terminal_profiles WHERE isfinite(x_terminal_id) AND isfinite(y_terminal_id)) USING (terminal_id)
WHERE tx_fraud = 0
GROUP BY customer_id
