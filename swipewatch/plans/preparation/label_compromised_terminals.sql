SELECT purchase_id, (count(report_id) > 0)::INT AS tx_fraud, 2 * (count(report_id) > 0)::INT AS tx_fraud_scenario
FROM raw_purchases AS p
LEFT JOIN compromise_reports AS r
  ON r.terminal_id = p.terminal_id AND p.start_date + p.tx_time_days BETWEEN r.start_date AND r.start_date + 27
GROUP BY purchase_id
