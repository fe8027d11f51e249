WITH states AS (
    SELECT *, false AS is_closed FROM customer_profiles
    UNION ALL BY NAME
    (FROM profile_updates QUALIFY row_number() OVER (PARTITION BY customer_id, valid_from ORDER BY update_id DESC) = 1)
), remaining AS (
    SELECT *, [x_customer_id, y_customer_id, mean_amount, std_amount, mean_nb_tx_per_day] AS numbers
    FROM states
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
    QUALIFY is_closed OR lag(is_closed, 1, true) OVER timeline OR numbers IS DISTINCT FROM lag(numbers) OVER timeline
)
SELECT customer_id,
       (count(*) FILTER (NOT is_closed) OVER periods)::INT AS version_no,
       valid_from,
       lead(valid_from) OVER periods AS valid_to,
       x_customer_id, y_customer_id, mean_amount, std_amount, mean_nb_tx_per_day
FROM remaining
WINDOW periods AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
QUALIFY NOT is_closed
