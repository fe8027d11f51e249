WITH to_score AS (${current_inputs})
SELECT row_key AS transaction_id,
       CASE WHEN parent_slot < 23 THEN 'hour'
            WHEN parent_slot < 30 THEN 'day_of_week'
            ELSE ['tx_amount', 'x_customer_id', 'y_customer_id', 'mean_amount', 'std_amount', 'mean_nb_tx_per_day',
                  'x_terminal_id', 'y_terminal_id'][parent_slot - 29] END AS input_name,
       count(*)::INT AS splits,
       sum(credit / len(leaf_nodes)) AS contribution,
       probability
FROM (${forest_paths}) JOIN (${forest_scores}) USING (row_key)
WHERE probability > 0.5 AND parent_slot IS NOT NULL
GROUP BY ALL
