WITH leaked AS (
    SELECT message_id
    FROM (
        SELECT message_id, channel,
            unnest(regexp_split_to_array(content, '[ \t\n\x0B\f\r]+')) AS token
        FROM stored
    ) t
    JOIN listed_emotes e ON e.name = t.token AND (e.channel IS NULL OR e.channel = t.channel)
)
SELECT channel, day, count(*) FILTER (is_leaked) AS removed,
    count(*) FILTER (NOT is_leaked) AS remaining,
    avg(sentiment) FILTER (NOT is_leaked) AS avg_sentiment
FROM (SELECT *, message_id IN (FROM leaked) AS is_leaked FROM stored)
GROUP BY ALL
