WITH matched AS (
    SELECT tx.transaction_id, tx.customer_id, u.* EXCLUDE (customer_id)
    FROM (${distinct_transactions}) AS tx
    LEFT JOIN profile_updates AS u ON u.customer_id = tx.customer_id AND u.valid_from <= tx.tx_datetime
    QUALIFY row_number() OVER (PARTITION BY tx.transaction_id ORDER BY u.valid_from DESC, u.update_id DESC) = 1
)
SELECT transaction_id, update_id, 'update' AS profile_source,
       x_customer_id, y_customer_id, mean_amount, std_amount, mean_nb_tx_per_day
FROM matched WHERE NOT is_closed
UNION ALL
SELECT transaction_id, update_id, 'closed', NULL, NULL, NULL, NULL, NULL FROM matched WHERE is_closed
UNION ALL
SELECT transaction_id, NULL, if(base.customer_id IS NULL, 'unknown', 'base'), base.* EXCLUDE (customer_id)
FROM matched LEFT JOIN customer_profiles AS base ON base.customer_id = matched.customer_id
WHERE update_id IS NULL
