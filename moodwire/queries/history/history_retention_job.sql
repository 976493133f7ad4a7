SELECT channel, time_bucket(INTERVAL 1 HOUR, timestamp) AS hour_start, is_subscriber, emotion,
    count(*) AS messages, count(sentiment) AS scored, avg(sentiment) AS avg_sentiment,
    count(*) FILTER (timestamp >= TIMESTAMPTZ '2024-03-26 00:00:00+00') AS remaining
FROM message_history
GROUP BY ALL
