SELECT batch_start, batch_name,
       count(*) AS transaction_rows,
       (SELECT count(*) FROM customer_profiles) AS customer_rows,
       (SELECT count(*) FROM terminal_profiles) AS terminal_rows,
       (SELECT count(*) FROM (${radius_join})) AS listed_terminals,
       coalesce(sum(finite_amount), 0) AS amount_sum
FROM (${distinct_transactions}) JOIN (${batch_span}) USING (batch_start)
GROUP BY batch_start, batch_name
