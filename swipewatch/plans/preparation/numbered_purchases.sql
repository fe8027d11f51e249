-- The columns of finalize_purchases that involve no random draw.
SELECT purchase_id, start_date,
       row_number() OVER (PARTITION BY start_date ORDER BY tx_datetime, purchase_id) - 1 AS transaction_id,
       tx_datetime, tx_time_seconds, customer_id, terminal_id,
       CASE WHEN isfinite(tx_amount) AND tx_amount >= 0 THEN round_even(tx_amount * 100, 0) / 100 END AS rounded_amount
FROM (${filter_valid_transactions}) JOIN (${offsets_to_timestamp}) USING (purchase_id)
