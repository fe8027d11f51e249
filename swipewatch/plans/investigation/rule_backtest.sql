WITH fired AS (
    SELECT *, coalesce(finite_amount > 220, false) AS by_amount,
           EXISTS (FROM compromise_reports AS r
                   WHERE r.terminal_id = tx.terminal_id AND r.reported_at <= tx.tx_datetime
                     AND tx.tx_date BETWEEN r.start_date AND r.start_date + 27) AS by_terminal,
           EXISTS (FROM compromise_reports AS r
                   WHERE r.customer_id = tx.customer_id AND r.reported_at <= tx.tx_datetime
                     AND tx.tx_date BETWEEN r.start_date AND r.start_date + 13) AS by_customer
    FROM (${distinct_transactions}) AS tx
), outcomes AS (
    SELECT *, [by_amount, by_terminal, by_customer, by_amount OR by_terminal OR by_customer][place] AS is_alert
    FROM (VALUES ('amount', 1), ('terminal', 2), ('customer', 3), ('any', 4)) AS rules(rule_name, place)
    LEFT JOIN fired ON true
)
SELECT rule_name, ${confusion_counts},
       coalesce(sum(finite_amount) FILTER (is_alert AND tx_fraud = 1), 0) AS caught_amount
FROM outcomes
GROUP BY rule_name
