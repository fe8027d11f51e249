WITH cards AS (
    SELECT run_id, tx_date, max(tx_fraud) = 1 AS defrauded,
           row_number() OVER (PARTITION BY run_id, tx_date ORDER BY max(fraud_score) DESC, customer_id) AS place
    FROM (${labelled_scores})
    GROUP BY run_id, tx_date, customer_id
)
SELECT run_id, tx_date, k,
       count(*) FILTER (place <= k) AS cards_checked,
       count(*) FILTER (place <= k AND defrauded) AS cards_caught,
       count(*) FILTER (defrauded) AS cards_defrauded,
       cards_caught / cards_checked AS card_precision
FROM cards, (VALUES (10), (100)) AS budgets(k)
GROUP BY run_id, tx_date, k
