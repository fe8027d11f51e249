SELECT request_id, record_no, v[1] AS tx_amount, v[2] AS x_customer_id, v[3] AS y_customer_id, v[4] AS mean_amount,
       v[5] AS std_amount, v[6] AS mean_nb_tx_per_day, v[7] AS x_terminal_id, v[8] AS y_terminal_id,
       v[9] AS day_of_week, v[10] AS hour
FROM (SELECT request_id, record_no, list(value ORDER BY place) AS v FROM (${record_fields}) GROUP BY ALL)
