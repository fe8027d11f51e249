WITH windows AS (
    SELECT customer_id, time_bucket(INTERVAL 6 HOUR, tx_datetime) - to_hours(back) AS window_start,
           count(*) AS transactions, coalesce(sum(finite_amount), 0) AS amount_sum
    FROM (${distinct_transactions}), range(0, 24, 6) AS starts(back)
    GROUP BY ALL
)
SELECT windows.*
FROM windows LEFT JOIN customer_profiles AS profile ON profile.customer_id = windows.customer_id
WHERE transactions > greatest(4, if(isfinite(mean_nb_tx_per_day), 3 * mean_nb_tx_per_day, 4))
