SELECT * EXCLUDE (tx_date, finite_amount) FROM (${distinct_transactions})
