WITH keyed AS (
    SELECT *, CASE file_name WHEN 'transactions.csv' THEN transaction_id
                             WHEN 'customers.csv' THEN customer_id
                             ELSE terminal_id END AS key
    FROM (${typed_lines})
), lines AS (
    SELECT *, count(*) OVER same_key AS uses, count(DISTINCT line_text) OVER same_key AS texts
    FROM keyed
    WINDOW same_key AS (PARTITION BY batch_name, file_name, key)
), expected AS (
    SELECT DISTINCT batch_name, unnest(['transactions.csv', 'customers.csv', 'terminals.csv']) AS file_name
    FROM csv_lines
)
SELECT batch_name, file_name,
       count(line_id) AS line_count,
       count(*) FILTER (verdict <> 'ok') AS unsound_lines,
       count(DISTINCT key) AS distinct_keys,
       count(DISTINCT key) FILTER (uses > 1) AS repeated_keys,
       count(DISTINCT key) FILTER (texts > 1) AS conflicting_keys,
       bool_and(count(line_id) > 0) OVER (PARTITION BY batch_name) AS batch_complete
FROM expected LEFT JOIN lines USING (batch_name, file_name)
GROUP BY batch_name, file_name
