WITH claims AS (
    SELECT DISTINCT report_id, start_date, unnest(['terminal', 'customer']) AS entity_kind,
           unnest([terminal_id, customer_id]) AS entity_id, unnest([28, 14]) AS days
    FROM compromise_reports
), covered AS (
    SELECT entity_kind, entity_id, start_date + later::INT AS day, count(*) FILTER (later = 0) AS starting
    FROM claims, unnest(range(days)) AS offsets(later)
    WHERE start_date IS NOT NULL AND entity_id IS NOT NULL
    GROUP BY ALL
), episodes AS (
    SELECT entity_kind, entity_id, min(day) AS first_day, max(day) AS last_day, sum(starting)::BIGINT AS reports
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY entity_kind, entity_id ORDER BY day))::INT AS run
          FROM covered)
    GROUP BY entity_kind, entity_id, run
), uses AS (
    SELECT *, unnest(['terminal', 'customer']) AS kind, unnest([terminal_id, customer_id]) AS id
    FROM (${distinct_transactions})
)
SELECT episodes.*, count(transaction_id) AS transactions, count(*) FILTER (tx_fraud = 1) AS frauds,
       coalesce(sum(finite_amount) FILTER (tx_fraud = 1), 0) AS fraud_amount
FROM episodes LEFT JOIN uses ON kind = entity_kind AND id = entity_id AND tx_date BETWEEN first_day AND last_day
GROUP BY ALL
