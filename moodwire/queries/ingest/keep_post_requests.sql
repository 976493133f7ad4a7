SELECT request_id, received_at, payload
FROM landed_requests
WHERE (request ->> '$.http.method') = 'POST'
