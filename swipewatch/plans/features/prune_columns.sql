SELECT * EXCLUDE (transaction_id, batch_start) FROM (${build_features})
