SELECT run_id, tx_fraud, (fraud_score > 0.5)::DOUBLE AS prediction FROM (${labelled_scores}) WHERE split_name = 'valid'
