WITH lines AS MATERIALIZED (${typed_lines}), sound AS (FROM lines WHERE verdict = 'ok')
SELECT t.batch_name, t.tx_amount, t.tx_fraud,
       c.x_customer_id, c.y_customer_id, c.mean_amount, c.std_amount, c.mean_nb_tx_per_day,
       m.x_terminal_id, m.y_terminal_id,
       (dayofweek(t.tx_datetime) + 1)::INT AS day_of_week, hour(t.tx_datetime)::INT AS hour
FROM (FROM sound WHERE file_name = 'transactions.csv') AS t
LEFT JOIN (FROM sound WHERE file_name = 'customers.csv') AS c
  ON c.batch_name = t.batch_name AND c.customer_id = t.customer_id
LEFT JOIN (FROM sound WHERE file_name = 'terminals.csv') AS m
  ON m.batch_name = t.batch_name AND m.terminal_id = t.terminal_id
WHERE t.batch_name IN (SELECT batch_name FROM lines GROUP BY batch_name HAVING count(DISTINCT file_name) = 3)
