-- Each transaction once, with its date, its batch and its amount if that is finite.
SELECT DISTINCT *,
       tx_datetime::DATE AS tx_date,
       tx_datetime::DATE - dayofweek(tx_datetime)::INT AS batch_start,
       CASE WHEN isfinite(tx_amount) THEN tx_amount END AS finite_amount
FROM card_transactions
