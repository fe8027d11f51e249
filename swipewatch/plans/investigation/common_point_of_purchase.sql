WITH tx AS (
    SELECT *, min(tx_datetime) FILTER (tx_fraud = 1 AND tx_fraud_scenario = 3)
              OVER (PARTITION BY customer_id) AS misused_at
    FROM card_transactions
), terminals AS (
    SELECT terminal_id,
           count(DISTINCT customer_id)
               FILTER (tx_datetime < misused_at AND tx_datetime >= misused_at - INTERVAL 14 DAY) AS victims,
           count(DISTINCT customer_id) AS customers,
           victims / customers AS victim_share
    FROM tx
    WHERE terminal_id IS NOT NULL
    GROUP BY terminal_id
)
SELECT *, victim_share / (
           SELECT count(DISTINCT customer_id) FILTER (misused_at IS NOT NULL) / count(DISTINCT customer_id) FROM tx
       ) AS lift
FROM terminals
WHERE victims >= 2
