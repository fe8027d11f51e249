WITH rejected AS (
    SELECT request_id, record_no, fault AS verdict, if(fault = 'record', NULL, key) AS bad_field
    FROM (${record_fields})
    WHERE fault IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id, record_no ORDER BY place) = 1
)
SELECT request_id, record_no, 'ok' AS verdict, NULL::VARCHAR AS bad_field,
       * EXCLUDE (request_id, record_no) REPLACE (day_of_week::INT AS day_of_week, hour::INT AS hour)
FROM (${decode_requests}) ANTI JOIN rejected USING (request_id, record_no)
UNION ALL BY NAME
FROM rejected
UNION ALL BY NAME
SELECT request_id, -1 AS record_no, 'payload' AS verdict FROM (${request_bodies}) WHERE records IS NULL
