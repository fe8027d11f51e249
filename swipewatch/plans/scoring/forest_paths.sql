-- For to_score(row_key, model_id, the ten inputs): every node that a row passes, and the step that led there.
WITH RECURSIVE nodes AS (
    SELECT DISTINCT *, fraud_count / (genuine_count + fraud_count) AS share FROM forest_nodes
), walk AS (
    SELECT row_key, ${slot_vector} AS slots, nodes.*, NULL::INT AS parent_slot, NULL::DOUBLE AS credit
    FROM to_score JOIN nodes ON nodes.model_id = to_score.model_id AND node_no = 0
    UNION ALL
    SELECT row_key, slots, child.*, walk.split_slot, child.share - walk.share
    FROM walk
    JOIN nodes AS child
      ON child.model_id = walk.model_id
     AND child.tree_no = walk.tree_no
     AND child.node_no = if(slots[walk.split_slot + 1] <= walk.split_threshold, walk.left_node, walk.right_node)
    WHERE walk.split_slot >= 0
)
SELECT * EXCLUDE (slots) FROM walk
