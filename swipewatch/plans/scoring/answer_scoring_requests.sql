SELECT request_id,
       CASE WHEN any_value(response) IS NULL OR bool_or(fault <> 'range') THEN 'invalid'
            WHEN count(record_no) = 0 OR count(fault) > 0 THEN 'unscorable'
            ELSE 'ok' END AS outcome,
       CASE WHEN outcome = 'ok' THEN any_value(response) END AS response
FROM (${encode_responses}) LEFT JOIN (${record_fields}) USING (request_id)
GROUP BY request_id
