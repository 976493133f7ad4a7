WITH RECURSIVE voices AS (
    SELECT DISTINCT message_id, token, name IS NOT NULL AS is_emote, if(is_emote, 0, score) AS value
    FROM message_tokens
    LEFT JOIN listed_emotes ON name = token
    LEFT JOIN sentiment_lexicon ON word = lower(token)
),
steps AS (
    SELECT 0 AS step, * FROM voices WHERE value IS NOT NULL
    UNION ALL
    SELECT step + 1, message_id, token, is_emote,
        if(is_emote, avg(mean) OVER (PARTITION BY token), value)
    FROM (SELECT *, avg(value) OVER (PARTITION BY message_id) AS mean FROM steps WHERE step < 10)
)
SELECT token AS name, count(*) AS messages, any_value(value) AS polarity
FROM steps
WHERE step = 10 AND is_emote
GROUP BY ALL
