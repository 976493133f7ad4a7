WITH visits AS (
    SELECT *,
        micros - lag(micros) OVER (PARTITION BY channel, chatter_name ORDER BY micros) AS silence
    FROM named
)
SELECT channel, chatter_name, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    count(*) AS messages,
    avg(sentiment) AS avg_sentiment
FROM (
    SELECT *,
        count(*) FILTER (silence > 600e6) OVER (
            PARTITION BY channel, chatter_name ORDER BY micros
        ) AS visit
    FROM visits
)
GROUP BY channel, chatter_name, visit
