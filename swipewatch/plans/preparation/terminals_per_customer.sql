SELECT customer_id,
       coalesce(list(terminal_id ORDER BY terminal_id) FILTER (terminal_id IS NOT NULL), []) AS available_terminals,
       count(terminal_id)::INT AS nb_terminals
FROM customer_profiles LEFT JOIN (${radius_join}) USING (customer_id)
GROUP BY customer_id
