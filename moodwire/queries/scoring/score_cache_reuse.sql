WITH known AS (
    SELECT content, arg_max(sentiment, message_id) AS sentiment,
        arg_max(emotion, message_id) AS emotion
    FROM message_history
    WHERE sentiment BETWEEN -1 AND 1 AND emotion IN (FROM emotions)
    GROUP BY content
)
SELECT message_id,
    CASE
        WHEN is_blank THEN 'blank'
        WHEN k.emotion IS NOT NULL THEN 'cached'
        WHEN message_id = first_id THEN 'call'
        ELSE 'shared'
    END AS route,
    if(is_blank, 0, k.sentiment) AS sentiment,
    if(is_blank, 'neutral', k.emotion) AS emotion,
    if(route IN ('call', 'shared'), first_id, NULL) AS call_id
FROM (SELECT *, min(message_id) OVER (PARTITION BY content) AS first_id FROM raw_messages)
LEFT JOIN known k USING (content)
