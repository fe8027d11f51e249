WITH rejected AS (
    SELECT request_id, count(*) AS bad FROM (${validate_records}) WHERE verdict NOT IN ('ok', 'payload') GROUP BY ALL
)
SELECT date_trunc('hour', received_at) AS hour_start, endpoint,
       count(*) AS requests,
       sum(copies - 1)::BIGINT AS retries,
       count(*) FILTER (bodies.records IS NULL) AS bad_payloads,
       coalesce(sum(len(bodies.records)), 0)::BIGINT AS records,
       coalesce(max(len(bodies.records)), 0) AS largest_request,
       coalesce(sum(bad), 0)::BIGINT AS bad_records
FROM (${request_bodies}) AS bodies LEFT JOIN rejected USING (request_id)
GROUP BY 1, 2
