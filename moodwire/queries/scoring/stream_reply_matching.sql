SELECT m.message_id, response_id, (epoch_us(received_at) - epoch_us(timestamp)) // 1000 AS wait_ms,
    response_id IS NULL AS timed_out
FROM raw_messages m
LEFT JOIN model_responses r
    ON r.message_id = m.message_id
        AND status = 200
        AND epoch_us(received_at) - epoch_us(timestamp) BETWEEN 0 AND 120e6
WHERE NOT is_blank
QUALIFY row_number() OVER (PARTITION BY m.message_id ORDER BY received_at, response_id) = 1
