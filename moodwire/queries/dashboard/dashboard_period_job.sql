SELECT channel, bucket_start, count(*) AS messages,
    count(*) FILTER (is_subscriber) AS subscriber_messages,
    count(*) FILTER (NOT is_subscriber) AS non_subscriber_messages,
    avg(sentiment) AS avg_sentiment,
    avg(sentiment) FILTER (is_subscriber) AS subscriber_sentiment,
    avg(sentiment) FILTER (NOT is_subscriber) AS non_subscriber_sentiment,
    count(*) FILTER (emotion = 'happy') AS happy,
    count(*) FILTER (emotion = 'sad') AS sad,
    count(*) FILTER (emotion = 'angry') AS angry,
    count(*) FILTER (emotion = 'neutral') AS neutral,
    count(*) FILTER (emotion = 'surprised') AS surprised,
    count(*) FILTER (emotion = 'disgusted') AS disgusted,
    count(*) FILTER (emotion = 'fearful') AS fearful,
    count(*) FILTER (is_other) AS other_emotion
FROM (SELECT *, (emotion IN (FROM emotions)) IS NOT TRUE AS is_other FROM stored)
WHERE timestamp >= TIMESTAMPTZ '2024-03-29 20:40:00+00'
    AND timestamp < TIMESTAMPTZ '2024-03-29 20:55:00+00'
GROUP BY channel, bucket_start
