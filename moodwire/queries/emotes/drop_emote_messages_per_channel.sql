SELECT message_id, channel, content, timestamp
FROM raw_messages ANTI JOIN scoped_emotes USING (message_id)
