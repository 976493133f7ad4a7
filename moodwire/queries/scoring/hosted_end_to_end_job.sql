WITH admitted AS (
    SELECT *, request ->> 'content' AS content,
        regexp_extract_all(coalesce(content, ''), '[^ \t\n\x0B\f\r]+') AS tokens,
        regexp_full_match(coalesce(content, ''), '[\t-\r\x1C-\x1F\x85\p{Z}]*') AS is_blank
    FROM landed_requests
    WHERE (request ->> '$.http.method') = 'POST'
),
files AS (
    SELECT * FROM complete_files
    QUALIFY row_number() OVER (PARTITION BY written_at ORDER BY file_id DESC) = 1
),
answers AS (
    SELECT content, sentiment, emotion
    FROM message_history
    WHERE sentiment BETWEEN -1 AND 1 AND emotion IN (FROM emotions)
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY message_id DESC) = 1
)
SELECT request_id,
    if(
        json_type(request, 'is_subscriber') = 'BOOLEAN', request ->> 'is_subscriber', NULL
    )::BOOLEAN AS is_subscriber,
    if(json_type(request, 'is_mod') = 'BOOLEAN', request ->> 'is_mod', NULL)::BOOLEAN AS is_mod,
    request ->> 'channel' AS channel, content, request ->> 'chatter_name' AS chatter_name,
    if(json_type(request, 'is_vip') = 'BOOLEAN', request ->> 'is_vip', NULL)::BOOLEAN AS is_vip,
    if(
        json_type(request, 'is_broadcaster') = 'BOOLEAN', request ->> 'is_broadcaster', NULL
    )::BOOLEAN AS is_broadcaster,
    received_at AS timestamp,
    if(is_blank, 0, answers.sentiment)::FLOAT AS sentiment,
    if(is_blank, 'neutral', answers.emotion) AS emotion,
    NOT is_blank AND answers.emotion IS NULL AS unscored,
    file_id
FROM admitted
ASOF LEFT JOIN files ON received_at >= written_at
LEFT JOIN answers USING (content)
WHERE NOT list_has_any(tokens, coalesce(names, []))
