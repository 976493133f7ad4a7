WITH pairs AS (
    SELECT message_id, h.timestamp IS NOT NULL AS is_stored, payload IS NOT NULL AS is_published,
        if(is_stored, h.channel, payload ->> 'channel') AS channel,
        sentiment IS NOT DISTINCT FROM (payload ->> 'sentiment')::FLOAT AS same_sentiment,
        emotion IS NOT DISTINCT FROM (payload ->> 'emotion') AS same_emotion
    FROM message_history h
    FULL JOIN (
        SELECT message_id, arg_max(payload, record_id) AS payload
        FROM scored_records
        WHERE message_id IS NOT NULL
        GROUP BY ALL
    ) USING (message_id)
)
SELECT channel,
    CASE
        WHEN NOT is_published THEN 'table_only'
        WHEN NOT is_stored THEN 'topic_only'
        WHEN same_sentiment THEN if(same_emotion, 'equal', 'emotion_differs')
        ELSE if(same_emotion, 'sentiment_differs', 'both_differ')
    END AS verdict,
    count(*) AS messages,
    min(message_id) AS first_message_id
FROM pairs
GROUP BY ALL
