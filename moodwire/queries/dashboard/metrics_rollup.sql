SELECT grain, grouping(channel) = 1 AS all_channels, channel,
    date_trunc(grain, make_timestamp(micros)) AT TIME ZONE 'UTC' AS bucket_start,
    count(*) AS messages, count(*) FILTER (is_subscriber) AS subscriber_messages,
    count(DISTINCT chatter_name) AS chatters, avg(sentiment) AS avg_sentiment
FROM (SELECT * EXCLUDE (bucket_start), unnest(['minute', 'hour', 'day']) AS grain FROM stored)
GROUP BY grain, bucket_start, ROLLUP (channel)
