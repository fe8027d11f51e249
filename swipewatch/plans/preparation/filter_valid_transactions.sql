SELECT DISTINCT * FROM raw_purchases
WHERE second_of_day > 0 AND second_of_day < 86400 AND customer_id IN (SELECT customer_id FROM (${radius_join}))
