SELECT channel, bucket_start, count(*) AS messages, avg(sentiment) AS avg_sentiment
FROM stored
GROUP BY ALL
