WITH marked AS (
    SELECT *,
        is_subscriber <> lag(is_subscriber) OVER (
            PARTITION BY channel, chatter_name ORDER BY micros, message_id
        ) AS flips
    FROM named
    WHERE is_subscriber IS NOT NULL
),
runs AS (
    SELECT channel, chatter_name, run, is_subscriber,
        first(message_id ORDER BY micros, message_id) AS message_id,
        min(timestamp) AS changed_at, count(*) AS messages, avg(sentiment) AS sentiment
    FROM (
        SELECT *,
            count(*) FILTER (flips) OVER (
                PARTITION BY channel, chatter_name ORDER BY micros, message_id
            ) AS run
        FROM marked
    )
    GROUP BY ALL
)
SELECT message_id, channel, chatter_name, changed_at,
    if(is_subscriber, 'subscribed', 'lapsed') AS direction,
    lag(messages) OVER w AS messages_before, messages AS messages_after,
    lag(sentiment) OVER w AS sentiment_before, sentiment AS sentiment_after
FROM runs
WINDOW w AS (PARTITION BY channel, chatter_name ORDER BY run)
QUALIFY run > 0
