WITH numbered AS (
    SELECT *,
        count(*) FILTER (silence > 1800e6) OVER (PARTITION BY channel ORDER BY micros) AS broadcast
    FROM (
        SELECT *, micros - lag(micros) OVER (PARTITION BY channel ORDER BY micros) AS silence
        FROM stored
        WHERE channel IS NOT NULL
    )
)
SELECT channel, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS messages,
    count(DISTINCT chatter_name) AS chatters, avg(sentiment) AS avg_sentiment,
    count(*) FILTER (is_subscriber) / count(*) AS subscriber_share,
    first(emotion ORDER BY votes DESC, emotion) AS top_emotion
FROM (
    SELECT *, count(emotion) OVER (PARTITION BY channel, broadcast, emotion) AS votes FROM numbered
)
GROUP BY channel, broadcast
