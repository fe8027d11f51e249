WITH counts AS (
    SELECT terminal_id, count(*) FILTER (tx_fraud IN (0, 1)) AS labelled, count(*) FILTER (tx_fraud = 1) AS frauds
    FROM terminal_profiles LEFT JOIN (${distinct_transactions}) USING (terminal_id)
    GROUP BY terminal_id
)
SELECT own.*, count(neighbour_id) AS neighbours,
       coalesce(sum(near.labelled), 0)::BIGINT AS near_labelled,
       coalesce(sum(near.frauds), 0)::BIGINT AS near_frauds,
       near_frauds / nullif(near_labelled, 0) AS near_fraud_rate
FROM (${terminal_neighbours}) AS pairs
JOIN counts AS own ON own.terminal_id = pairs.terminal_id
LEFT JOIN counts AS near ON near.terminal_id = neighbour_id
GROUP BY 1, 2, 3
