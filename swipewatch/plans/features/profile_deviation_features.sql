SELECT transaction_id,
       CASE WHEN isfinite(mean_amount) AND mean_amount > 0 THEN finite_amount / mean_amount END AS amount_ratio,
       CASE WHEN isfinite(mean_amount) AND isfinite(std_amount) AND std_amount > 0
            THEN (finite_amount - mean_amount) / std_amount END AS amount_z,
       CASE WHEN isfinite(x_customer_id) AND isfinite(y_customer_id)
             AND isfinite(x_terminal_id) AND isfinite(y_terminal_id)
            THEN sqrt(pow(x_customer_id - x_terminal_id, 2) + pow(y_customer_id - y_terminal_id, 2))
       END AS home_distance,
       home_distance >= 5 AS out_of_reach
FROM (${model_inputs})
