WITH unusual AS (
    FROM (${model_inputs})
    WHERE isfinite(mean_amount) AND isfinite(std_amount) AND std_amount > 0
      AND finite_amount > mean_amount + 3 * std_amount
), loads AS (
    SELECT *, (SELECT count(*) FROM unusual AS past
               WHERE past.customer_id = now.customer_id AND past.tx_datetime <= now.tx_datetime
                 AND past.tx_datetime > now.tx_datetime - INTERVAL 14 DAY) AS load
    FROM unusual AS now
)
SELECT customer_id, min(tx_datetime) FILTER (load >= 3) AS flagged_at, max(load) AS peak_load,
       count(*) AS unusual_count, sum(tx_amount) AS unusual_amount
FROM loads
GROUP BY customer_id
HAVING peak_load >= 3
