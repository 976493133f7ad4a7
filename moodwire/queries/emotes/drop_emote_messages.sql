SELECT message_id, channel, content, timestamp
FROM raw_messages
WHERE message_id NOT IN (
    SELECT message_id FROM message_tokens WHERE token IN (SELECT name FROM listed_emotes)
)
