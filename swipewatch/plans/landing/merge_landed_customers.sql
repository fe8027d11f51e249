WITH dated AS (
    SELECT *, try_strptime(batch_name[:10], '%d_%m_%Y')::DATE AS batch_date
    FROM (${csv_scan})
    WHERE file_name = 'customers.csv' AND regexp_matches(batch_name, '^\d\d_\d\d_\d{4}')
)
SELECT customer_id,
       min(batch_date) OVER customer AS first_batch,
       batch_date AS last_batch,
       count(DISTINCT batch_date) OVER customer AS batch_count,
       x_customer_id, y_customer_id, mean_amount, std_amount, mean_nb_tx_per_day, available_terminals
FROM dated
WHERE customer_id IS NOT NULL AND batch_date IS NOT NULL
WINDOW customer AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (customer ORDER BY batch_date DESC, line_id DESC) = 1
