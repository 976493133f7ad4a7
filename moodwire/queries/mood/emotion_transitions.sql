WITH neighbours AS (
    SELECT channel, lag(emotion) OVER w AS from_emotion, emotion AS to_emotion
    FROM stored
    WHERE channel IS NOT NULL AND emotion IN (FROM emotions)
    WINDOW w AS (PARTITION BY channel ORDER BY timestamp, message_id)
    QUALIFY micros - lag(micros) OVER w <= 60e6
)
SELECT *, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY channel, from_emotion) AS probability
FROM neighbours
GROUP BY channel, from_emotion, to_emotion
