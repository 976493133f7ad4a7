WITH files AS (
    SELECT *
    FROM complete_files QUALIFY row_number() OVER (
        PARTITION BY written_at ORDER BY file_id DESC
    ) = 1
)
SELECT message_id, timestamp, text AS value, file_id
FROM raw_messages ASOF LEFT JOIN files ON timestamp >= written_at
WHERE NOT list_has_any(tokens, coalesce(names, []))
