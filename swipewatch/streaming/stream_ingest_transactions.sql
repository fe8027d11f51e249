SELECT transaction_id, batch_start, tx_datetime, customer_id, terminal_id, tx_amount, tx_fraud,
       received_at >= batch_start + 7 AS is_late
FROM (${distinct_transactions})
WHERE terminal_id IS NOT NULL AND finite_amount >= 0
