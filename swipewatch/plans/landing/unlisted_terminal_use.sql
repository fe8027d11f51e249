WITH sound AS MATERIALIZED (${csv_scan}), lists AS (
    SELECT batch_name, customer_id, list_distinct(flatten(list(available_terminals))) AS listed
    FROM sound
    WHERE available_terminals IS NOT NULL
    GROUP BY ALL
)
SELECT line_id, batch_name, customer_id, terminal_id, tx_amount, len(listed)::INT AS listed_terminals
FROM sound JOIN lists USING (batch_name, customer_id)
WHERE file_name = 'transactions.csv' AND NOT list_contains(listed, terminal_id)
