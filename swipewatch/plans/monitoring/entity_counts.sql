-- The exact counts that heavy_hitters estimates.
WITH uses AS (
    SELECT batch_start, batch_transactions,
           unnest(['customer', 'terminal']) AS entity_kind, unnest([customer_id, terminal_id]) AS entity_id
    FROM (SELECT *, count(*) OVER (PARTITION BY batch_start) AS batch_transactions FROM (${distinct_transactions}))
)
SELECT batch_start, entity_kind, entity_id, batch_transactions, count(*) AS transactions
FROM uses
WHERE entity_id IS NOT NULL
GROUP BY ALL
