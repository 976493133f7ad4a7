SELECT channel, window_start,
    row_number() OVER (
        PARTITION BY channel, window_start ORDER BY messages DESC, name
    )::INT AS place,
    name, messages
FROM (
    SELECT channel, time_bucket(INTERVAL 15 MINUTES, timestamp) AS window_start, name,
        count(*) AS messages
    FROM scoped_emotes
    WHERE channel IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 3
