WITH RECURSIVE links AS (
    SELECT customer_id, terminal_id, count(*) AS frauds
    FROM (${distinct_transactions})
    WHERE tx_fraud = 1 AND terminal_id IS NOT NULL
    GROUP BY ALL
), reached AS (
    SELECT terminal_id, min(customer_id) AS origin FROM links GROUP BY terminal_id
    UNION
    SELECT onward.terminal_id, origin
    FROM reached JOIN links AS back USING (terminal_id) JOIN links AS onward USING (customer_id)
), ringed AS (
    FROM links JOIN (SELECT terminal_id, min(origin) AS ring_id FROM reached GROUP BY ALL) USING (terminal_id)
), rings AS (
    SELECT ring_id, count(DISTINCT customer_id) AS ring_customers, count(DISTINCT terminal_id) AS ring_terminals,
           sum(frauds)::BIGINT AS ring_frauds
    FROM ringed
    GROUP BY ring_id
)
SELECT DISTINCT unnest(['customer', 'terminal']) AS entity_kind, unnest([customer_id, terminal_id]) AS entity_id,
       rings.*
FROM ringed JOIN rings ON rings.ring_id = ringed.ring_id
