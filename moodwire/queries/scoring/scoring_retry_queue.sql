SELECT message_id, content, count(response_id) AS attempts,
    last(status ORDER BY received_at, response_id) AS last_status,
    max(received_at) AS last_received_at
FROM raw_messages
ANTI JOIN usable_replies USING (message_id)
LEFT JOIN model_responses USING (message_id)
WHERE NOT is_blank
GROUP BY ALL
