WITH buckets AS (
    SELECT channel, bucket_start, count(*) AS messages, avg(sentiment) AS avg_sentiment,
        first(emotion ORDER BY votes DESC, emotion) AS top_emotion,
        sum(count(*)) OVER (
            PARTITION BY channel ORDER BY epoch_ms(bucket_start) RANGE 900000 PRECEDING
        ) - count(*) AS recent
    FROM (
        SELECT *, count(emotion) OVER (PARTITION BY channel, bucket_start, emotion) AS votes
        FROM stored
        WHERE channel IS NOT NULL
    )
    GROUP BY channel, bucket_start
)
SELECT channel, bucket_start, messages, recent / 30 AS baseline, avg_sentiment, top_emotion
FROM buckets
WHERE messages >= 5 AND messages * 30 >= recent * 4
