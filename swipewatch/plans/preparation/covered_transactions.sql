-- Each transaction, and whether a report covers its terminal on its date.
SELECT *, EXISTS (
           FROM compromise_reports AS r
           WHERE r.terminal_id = tx.terminal_id AND tx.tx_date BETWEEN r.start_date AND r.start_date + 27
       ) AS is_covered
FROM (${distinct_transactions}) AS tx
