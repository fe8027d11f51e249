-- A select list of the four counts of is_alert against tx_fraud.
count(*) FILTER (is_alert AND tx_fraud = 1) AS tp,
count(*) FILTER (is_alert AND tx_fraud = 0) AS fp,
count(*) FILTER (NOT is_alert AND tx_fraud = 1) AS fn,
count(*) FILTER (NOT is_alert AND tx_fraud = 0) AS tn
