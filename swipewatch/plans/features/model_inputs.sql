-- Each transaction with its ten inputs, and whether it can be scored and trained on.
SELECT *, is_scorable AND coalesce(tx_fraud IN (0, 1), false) AS is_usable
FROM (
    SELECT *,
           (dayofweek(tx_datetime) + 1)::INT AS day_of_week,
           hour(tx_datetime)::INT AS hour,
           coalesce(isfinite(tx_amount) AND isfinite(x_customer_id) AND isfinite(y_customer_id)
                    AND isfinite(mean_amount) AND isfinite(std_amount) AND isfinite(mean_nb_tx_per_day)
                    AND isfinite(x_terminal_id) AND isfinite(y_terminal_id), false) AS is_scorable
    FROM (${distinct_transactions})
    LEFT JOIN customer_profiles USING (customer_id)
    LEFT JOIN terminal_profiles USING (terminal_id)
)
