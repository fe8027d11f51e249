-- Each scoring request once, with its records, which are null if the payload lacks its endpoint's shape.
SELECT request_id, received_at, endpoint, copies, CASE
           WHEN json_type(body) <> 'OBJECT' THEN NULL
           WHEN endpoint = '/predict' THEN [body]
           WHEN json_type(body -> 'transactions') = 'ARRAY' THEN json_extract(body, '$.transactions[*]')
       END AS records
FROM (
    SELECT request_id, received_at, endpoint, count(*) AS copies,
           any_value(if(json_valid(payload), payload, 'null'))::JSON AS body
    FROM scoring_requests
    WHERE endpoint IN ('/predict', '/predict_batch')
    GROUP BY ALL
)
