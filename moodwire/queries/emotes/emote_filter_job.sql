SELECT message_id, decode(key) AS key, text AS value, timestamp
FROM raw_records
WHERE message_id NOT IN (SELECT message_id FROM message_tokens JOIN flat_names ON token = name)
