WITH shown AS (
    SELECT *, strftime(make_timestamp(epoch_us(bucket_start)), '%Y-%m-%d %H:%M:%S') AS item
    FROM stored
    WHERE timestamp >= TIMESTAMPTZ '2024-03-29 20:40:00+00'
        AND timestamp < TIMESTAMPTZ '2024-03-29 20:55:00+00'
)
SELECT 'sentiment_all' AS panel, item, count(*) AS messages, avg(sentiment) AS value
FROM shown
GROUP BY item
UNION ALL SELECT 'sentiment_subscribers', item, count(*), avg(sentiment)
FROM shown
WHERE is_subscriber
GROUP BY item
UNION ALL SELECT 'sentiment_non_subscribers', item, count(*), avg(sentiment)
FROM shown
WHERE NOT is_subscriber
GROUP BY item
UNION ALL SELECT 'activity', item, count(*), count(*) FROM shown GROUP BY item
UNION ALL SELECT 'emotion_share', emotion, count(*), count(*) / (SELECT count(*) FROM shown)
FROM shown
GROUP BY emotion
UNION ALL SELECT 'subscriber_share', is_subscriber::VARCHAR, count(*),
    count(*) / (SELECT count(*) FROM shown)
FROM shown
GROUP BY is_subscriber
