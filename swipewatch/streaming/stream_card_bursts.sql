WITH gaps AS (
    SELECT *, tx_datetime > lag(tx_datetime) OVER (PARTITION BY customer_id ORDER BY tx_datetime)
                            + INTERVAL 300 SECOND AS is_new
    FROM (${distinct_transactions})
)
SELECT customer_id, min(tx_datetime) AS first_at, max(tx_datetime) AS last_at, count(*) AS transactions,
       count(DISTINCT terminal_id) AS terminals, coalesce(sum(finite_amount), 0) AS amount_sum
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY customer_id ORDER BY tx_datetime) AS session_no FROM gaps)
GROUP BY customer_id, session_no
HAVING transactions >= 3
