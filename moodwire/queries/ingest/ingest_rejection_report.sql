SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start,
    request ->> '$.host.ip' AS sender,
    CASE
        WHEN request IS NULL THEN 'unreadable'
        WHEN (request ->> '$.http.method') IS NULL THEN 'no_method'
        WHEN (request ->> '$.http.method') <> 'POST' THEN 'wrong_method'
        ELSE 'accepted'
    END AS outcome,
    count(*) AS requests,
    min(request_id) AS first_request_id
FROM landed_requests
GROUP BY ALL
