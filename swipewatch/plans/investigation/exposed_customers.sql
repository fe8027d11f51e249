WITH tx AS (
    SELECT *, NOT is_covered AND tx_fraud = 1
              AND tx_datetime > min(tx_datetime) FILTER (is_covered) OVER (PARTITION BY customer_id) AS is_later_fraud
    FROM (${covered_transactions})
)
SELECT customer_id,
       count(*) FILTER (is_covered) AS exposures,
       count(DISTINCT terminal_id) FILTER (is_covered) AS exposed_terminals,
       min(tx_datetime) FILTER (is_covered) AS first_exposure,
       max(tx_datetime) FILTER (is_covered) AS last_exposure,
       count(*) FILTER (is_later_fraud) AS later_frauds,
       coalesce(sum(finite_amount) FILTER (is_later_fraud), 0) AS later_fraud_amount
FROM tx
GROUP BY customer_id
HAVING exposures > 0
