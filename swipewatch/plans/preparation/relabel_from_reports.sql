SELECT transaction_id, batch_start, fraud AS tx_fraud, scenario AS tx_fraud_scenario,
       fraud IS DISTINCT FROM tx_fraud OR scenario IS DISTINCT FROM tx_fraud_scenario AS changed
FROM (
    SELECT *,
           if(is_covered, 1, tx_fraud) AS fraud,
           if(is_covered AND tx_fraud_scenario IS DISTINCT FROM 3, 2, tx_fraud_scenario) AS scenario
    FROM (${covered_transactions})
)
