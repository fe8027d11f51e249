SELECT DISTINCT r.start_date AS window_start, purchase_id, p.customer_id,
       (p.start_date + p.tx_time_days - r.start_date)::INT AS days_in
FROM raw_purchases AS p JOIN compromise_reports AS r USING (customer_id)
WHERE days_in BETWEEN 0 AND 13
