-- Each score from 0 to 1, once, with its labelled transaction.
SELECT * FROM (SELECT DISTINCT * FROM run_scores) JOIN (${distinct_transactions}) USING (transaction_id)
WHERE fraud_score BETWEEN 0 AND 1 AND tx_fraud IN (0, 1)
