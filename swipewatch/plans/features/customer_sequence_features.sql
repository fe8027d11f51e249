WITH placed AS (
    FROM (${distinct_transactions})
    LEFT JOIN (FROM terminal_profiles WHERE isfinite(x_terminal_id) AND isfinite(y_terminal_id)) USING (terminal_id)
)
SELECT transaction_id,
       lag(transaction_id) OVER card AS previous_id,
       (epoch_us(tx_datetime) - epoch_us(lag(tx_datetime) OVER card)) / 1e6 AS gap_seconds,
       sqrt(pow(x_terminal_id - lag(x_terminal_id) OVER card, 2)
            + pow(y_terminal_id - lag(y_terminal_id) OVER card, 2)) AS hop_distance,
       hop_distance / (nullif(gap_seconds, 0) / 3600) AS hop_speed,
       CASE WHEN terminal_id IS NOT NULL THEN row_number() OVER visits - 1 END AS earlier_visits
FROM placed
WINDOW card AS (PARTITION BY customer_id ORDER BY tx_datetime, transaction_id),
       visits AS (PARTITION BY customer_id, terminal_id ORDER BY tx_datetime, transaction_id)
