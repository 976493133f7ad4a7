SELECT channel, bucket_start, count(*) AS messages, avg(sentiment) AS avg_sentiment
FROM stored
WHERE NOT is_subscriber
GROUP BY ALL
