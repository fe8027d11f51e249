SELECT customer_id, count(*) AS transactions, avg(finite_amount) AS mean_amount,
       stddev_samp(finite_amount) AS std_amount, max(finite_amount) AS max_amount,
       last(transaction_id ORDER BY tx_datetime, transaction_id) AS last_transaction_id,
       max(tx_datetime) AS last_at,
       last(terminal_id ORDER BY tx_datetime, transaction_id) AS last_terminal_id
FROM (${distinct_transactions})
GROUP BY customer_id
