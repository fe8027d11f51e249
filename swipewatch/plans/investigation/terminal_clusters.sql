WITH RECURSIVE pairs AS MATERIALIZED (${terminal_neighbours}), sized AS (
    SELECT terminal_id, count(neighbour_id) AS neighbours FROM pairs GROUP BY terminal_id
), cores AS (SELECT terminal_id FROM sized WHERE neighbours >= 3), reached AS (
    SELECT terminal_id, terminal_id AS origin FROM cores
    UNION
    SELECT neighbour_id, origin FROM reached JOIN cores USING (terminal_id) JOIN pairs USING (terminal_id)
)
SELECT terminal_id, neighbours,
       CASE WHEN neighbours >= 3 THEN 'core' WHEN count(origin) > 0 THEN 'border' ELSE 'noise' END AS point_kind,
       min(origin) AS cluster_id
FROM sized LEFT JOIN reached USING (terminal_id)
GROUP BY terminal_id, neighbours
