SELECT batch_start,
       sum(copies)::BIGINT AS delivered_rows,
       count(*) AS transactions,
       count(*) FILTER (finite_amount IS NULL OR finite_amount < 0) AS bad_amount,
       count(*) FILTER (terminal_id IS NULL) AS no_terminal,
       count(terminal_id) FILTER (terminal_id NOT IN (SELECT terminal_id FROM terminal_profiles)) AS unknown_terminal,
       count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM customer_profiles)) AS unknown_customer,
       count(*) FILTER (coalesce(tx_fraud, -1) NOT IN (0, 1)) AS unlabelled,
       count(*) FILTER (
           tx_time_days IS DISTINCT FROM tx_date - batch_start
           OR tx_time_seconds IS DISTINCT FROM floor(epoch(tx_datetime - batch_start::TIMESTAMP))
       ) AS bad_offset,
       count(*) FILTER (received_at >= batch_start + 7) AS late
FROM (${distinct_transactions})
JOIN (SELECT transaction_id, count(*) AS copies FROM card_transactions GROUP BY ALL) USING (transaction_id)
GROUP BY batch_start
