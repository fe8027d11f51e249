SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY distance, terminal_id))::INT AS near_rank,
       terminal_id, distance
FROM (${terminal_distances})
QUALIFY near_rank <= 3
