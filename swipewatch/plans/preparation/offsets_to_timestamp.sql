SELECT DISTINCT purchase_id,
       second_of_day + 86400 * tx_time_days::BIGINT AS tx_time_seconds,
       start_date + to_seconds(tx_time_seconds) AS tx_datetime
FROM raw_purchases
