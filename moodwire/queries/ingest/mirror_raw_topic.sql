SELECT message_id, decode(key) AS key, text AS value, timestamp FROM raw_records
