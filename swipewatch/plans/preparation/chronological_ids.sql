SELECT transaction_id, tx_datetime, row_number() OVER (ORDER BY tx_datetime, transaction_id) - 1 AS chronological_id
FROM (${distinct_transactions})
