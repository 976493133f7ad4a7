WITH moves AS (
    SELECT *, lag(channel) OVER w AS from_channel, lag(sentiment) OVER w AS leaving
    FROM named
    WINDOW w AS (PARTITION BY chatter_name ORDER BY micros, message_id)
    QUALIFY from_channel <> channel AND micros - lag(micros) OVER w <= 1800e6
)
SELECT from_channel, channel AS to_channel, count(*) AS moves,
    count(DISTINCT chatter_name) AS chatters,
    avg(leaving) AS sentiment_leaving, avg(sentiment) AS sentiment_arriving
FROM moves
GROUP BY ALL
