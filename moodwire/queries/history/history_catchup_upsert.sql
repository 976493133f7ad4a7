WITH winners AS (
    SELECT *, try_cast(payload ->> 'timestamp' AS TIMESTAMPTZ) AS timestamp
    FROM scored_records
    WHERE message_id IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY record_id DESC) = 1
)
SELECT *, 'kept' AS origin FROM message_history ANTI JOIN winners USING (message_id)
UNION ALL
SELECT message_id, (payload ->> 'is_subscriber')::BOOLEAN, (payload ->> 'is_mod')::BOOLEAN,
    payload ->> 'channel', payload ->> 'content', payload ->> 'chatter_name',
    (payload ->> 'is_vip')::BOOLEAN, (payload ->> 'is_broadcaster')::BOOLEAN,
    timestamp, (payload ->> 'sentiment')::FLOAT, payload ->> 'emotion',
    if(message_id IN (SELECT message_id FROM message_history), 'updated', 'inserted')
FROM winners
