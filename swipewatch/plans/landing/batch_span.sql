SELECT batch_start, min(tx_datetime) AS first_at, max(tx_datetime) AS last_at,
       strftime(first_at, '%d_%m_%Y') || '-' || strftime(last_at, '%d_%m_%Y') AS batch_name
FROM (${distinct_transactions})
GROUP BY batch_start
