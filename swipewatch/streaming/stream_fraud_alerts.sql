SELECT transaction_id, customer_id, tx_datetime, tx_amount, probability,
       CASE WHEN probability > 0.5 AND finite_amount > 220 THEN 'both'
            WHEN probability > 0.5 THEN 'model'
            ELSE 'amount' END AS reason
FROM (${distinct_transactions}) LEFT JOIN (${score_transactions}) USING (transaction_id)
WHERE probability > 0.5 OR finite_amount > 220
