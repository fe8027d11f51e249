-- The distance from every located customer to every located terminal.
SELECT customer_id, terminal_id,
       sqrt(pow(x_customer_id - x_terminal_id, 2) + pow(y_customer_id - y_terminal_id, 2)) AS distance
FROM customer_profiles, terminal_profiles
WHERE isfinite(x_customer_id) AND isfinite(y_customer_id) AND isfinite(x_terminal_id) AND isfinite(y_terminal_id)
