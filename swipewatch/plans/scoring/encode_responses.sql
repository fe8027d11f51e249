WITH answers AS (
    SELECT request_id, list(prediction ORDER BY record_no) AS predictions FROM (${stream_scoring}) GROUP BY request_id
)
SELECT request_id, CASE
           WHEN records IS NULL THEN NULL
           WHEN endpoint = '/predict' THEN json_object('isfraud', predictions[1]::INT)
           ELSE json_object('isfraud', coalesce(predictions, []))
       END::VARCHAR AS response
FROM (${request_bodies}) LEFT JOIN answers USING (request_id)
