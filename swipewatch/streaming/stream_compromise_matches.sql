WITH tx AS (${distinct_transactions}), hits AS (
    SELECT transaction_id, report_id, received_at, reported_at, 'terminal' AS side
    FROM tx JOIN compromise_reports USING (terminal_id)
    WHERE tx_date BETWEEN start_date AND start_date + 27
    UNION
    SELECT transaction_id, report_id, received_at, reported_at, 'customer'
    FROM tx JOIN compromise_reports USING (customer_id)
    WHERE tx_date BETWEEN start_date AND start_date + 13
)
SELECT transaction_id, report_id, if(count(*) = 2, 'both', min(side)) AS matched_on,
       greatest(received_at, reported_at) AS known_at, reported_at > received_at AS retroactive
FROM hits
GROUP BY transaction_id, report_id, received_at, reported_at
