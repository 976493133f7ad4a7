SELECT message_id,
    if(
        json_type(payload, 'is_subscriber') = 'BOOLEAN', payload ->> 'is_subscriber', NULL
    )::BOOLEAN AS is_subscriber,
    if(json_type(payload, 'is_mod') = 'BOOLEAN', payload ->> 'is_mod', NULL)::BOOLEAN AS is_mod,
    channel, content, chatter_name,
    if(json_type(payload, 'is_vip') = 'BOOLEAN', payload ->> 'is_vip', NULL)::BOOLEAN AS is_vip,
    if(
        json_type(payload, 'is_broadcaster') = 'BOOLEAN', payload ->> 'is_broadcaster', NULL
    )::BOOLEAN AS is_broadcaster,
    timestamp,
    if(
        strftime(written, '%d-%m-%Y %H:%M:%S') = (payload ->> 'timestamp'),
        written AT TIME ZONE 'UTC', NULL
    ) AS payload_time,
    payload IS NULL AS corrupt
FROM (
    SELECT *, try_strptime(payload ->> 'timestamp', '%d-%m-%Y %H:%M:%S') AS written
    FROM raw_messages
)
