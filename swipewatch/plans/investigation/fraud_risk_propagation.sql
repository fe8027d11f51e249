WITH RECURSIVE edges AS (
    SELECT unnest(['customer', 'terminal']) AS entity_kind, unnest([customer_id, terminal_id]) AS entity_id,
           unnest(['terminal', 'customer']) AS other_kind, unnest([terminal_id, customer_id]) AS other_id
    FROM (${distinct_transactions})
    WHERE terminal_id IS NOT NULL
), named AS (
    SELECT DISTINCT unnest(['customer', 'terminal']) AS entity_kind, unnest([customer_id, terminal_id]) AS entity_id,
           true AS is_named
    FROM compromise_reports
), nodes AS (
    SELECT entity_kind, entity_id, is_named IS NOT NULL AS is_seed, count(*) AS degree,
           if(is_named, 1 / count(is_named) OVER (), 0) AS restart
    FROM edges LEFT JOIN named USING (entity_kind, entity_id)
    GROUP BY entity_kind, entity_id, is_named
), walk AS (
    SELECT 0 AS step, *, restart AS risk FROM nodes
    UNION ALL
    SELECT step + 1, nodes.*, 0.15 * nodes.restart + 0.85 * sum(walk.risk / walk.degree)
    FROM walk
    JOIN edges USING (entity_kind, entity_id)
    JOIN nodes ON nodes.entity_kind = other_kind AND nodes.entity_id = other_id
    WHERE step < 10
    GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT entity_kind, entity_id, is_seed, risk FROM walk WHERE step = 10
