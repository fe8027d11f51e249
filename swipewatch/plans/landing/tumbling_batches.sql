SELECT transaction_id, batch_start, batch_start + 7 AS next_start FROM (${distinct_transactions})
