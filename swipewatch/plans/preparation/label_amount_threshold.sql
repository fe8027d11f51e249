SELECT DISTINCT purchase_id, tx_amount,
       coalesce(isfinite(tx_amount) AND tx_amount > 220, false)::INT AS tx_fraud,
       tx_fraud AS tx_fraud_scenario
FROM raw_purchases
