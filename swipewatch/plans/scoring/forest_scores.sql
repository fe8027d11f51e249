-- For to_score(row_key, model_id, the ten inputs): the leaves that each row reaches, and its probability.
SELECT row_key, model_id, list(node_no ORDER BY tree_no) AS leaf_nodes,
       sum(share ORDER BY tree_no) / count(*) AS probability
FROM (${forest_paths})
WHERE split_slot < 0
GROUP BY row_key, model_id
