-- The ten fields of each record, with what is wrong with them.
WITH records AS (
    SELECT request_id, (generate_subscripts(records, 1) - 1)::INT AS record_no, unnest(records) AS record
    FROM (${request_bodies})
), keys AS (
    SELECT unnest(['TX_AMOUNT', 'x_customer_id', 'y_customer_id', 'mean_amount', 'std_amount', 'mean_nb_tx_per_day',
                   'x_terminal_id', 'y_terminal_id', 'day_of_week', 'hour']) AS key,
           unnest(range(10)) AS place
)
SELECT request_id, record_no, key, place,
       record ->> key AS text,
       CASE WHEN regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') THEN try_cast(text AS DOUBLE)
            WHEN text IS NOT NULL THEN 'NaN'::DOUBLE END AS value,
       CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'record'
            WHEN text IS NULL THEN 'missing'
            WHEN NOT isfinite(value) OR (place >= 8 AND value <> trunc(value)) THEN 'type'
            WHEN place >= 8 AND value NOT BETWEEN 0 AND if(key = 'hour', 23, 7) THEN 'range' END AS fault
FROM records, keys
