SELECT customer_id, update_id, valid_from, x_customer_id, y_customer_id, mean_amount, std_amount, mean_nb_tx_per_day
FROM (
    FROM profile_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC, update_id DESC) = 1
)
WHERE NOT is_closed
UNION ALL BY NAME
FROM customer_profiles WHERE customer_id NOT IN (SELECT customer_id FROM profile_updates)
