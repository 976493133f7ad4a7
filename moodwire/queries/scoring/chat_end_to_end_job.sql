WITH admitted AS (
    SELECT *, request ->> 'content' AS content
    FROM landed_requests
    WHERE (request ->> '$.http.method') = 'POST'
),
with_emotes AS (
    SELECT request_id
    FROM (
        SELECT request_id, unnest(regexp_split_to_array(content, '[ \t\n\x0B\f\r]+')) AS name
        FROM admitted
    )
    SEMI JOIN listed_emotes USING (name)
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
    coalesce(sentiment, 0)::FLOAT AS sentiment,
    coalesce(emotion, 'neutral') AS emotion
FROM admitted ANTI JOIN with_emotes USING (request_id) LEFT JOIN lexicon_scores USING (content)
