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
    if(is_blank, 0, r.sentiment) AS sentiment,
    if(is_blank, 'neutral', r.emotion) AS emotion,
    NOT is_blank AND r.emotion IS NULL AS unscored
FROM raw_messages LEFT JOIN usable_replies r USING (message_id)
