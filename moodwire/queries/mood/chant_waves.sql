WITH lines AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY channel, content ORDER BY micros) AS silence
    FROM stored
    WHERE channel IS NOT NULL AND regexp_matches(content, '[^\t-\r\x1C-\x1F\x85\p{Z}]')
)
SELECT channel, content, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    count(*) AS messages,
    count(DISTINCT chatter_name) AS chatters, avg(sentiment) AS avg_sentiment
FROM (
    SELECT *,
        count(*) FILTER (silence > 60e6) OVER (
            PARTITION BY channel, content ORDER BY micros
        ) AS wave
    FROM lines
)
GROUP BY channel, content, wave
HAVING chatters >= 3
