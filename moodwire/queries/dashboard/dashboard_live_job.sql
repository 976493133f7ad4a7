SELECT channel, bucket_start + to_seconds(30 * step) AS window_end, count(*) AS messages,
    avg(sentiment) AS avg_sentiment,
    avg(sentiment) FILTER (is_subscriber) AS subscriber_sentiment,
    avg(sentiment) FILTER (NOT is_subscriber) AS non_subscriber_sentiment,
    count(*) FILTER (is_subscriber) / count(*) AS subscriber_share,
    count(*) FILTER (NOT is_subscriber) / count(*) AS non_subscriber_share,
    count(*) FILTER (emotion = 'happy') / count(*) AS happy,
    count(*) FILTER (emotion = 'sad') / count(*) AS sad,
    count(*) FILTER (emotion = 'angry') / count(*) AS angry,
    count(*) FILTER (emotion = 'neutral') / count(*) AS neutral,
    count(*) FILTER (emotion = 'surprised') / count(*) AS surprised,
    count(*) FILTER (emotion = 'disgusted') / count(*) AS disgusted,
    count(*) FILTER (emotion = 'fearful') / count(*) AS fearful,
    count(*) FILTER (is_other) / count(*) AS other_emotion
FROM (
    SELECT *, (emotion IN (FROM emotions)) IS NOT TRUE AS is_other,
        unnest(generate_series(1, 30)) AS step
    FROM stored
)
GROUP BY 1, 2
