WITH pairs AS (
    SELECT emotion, word, count(*) AS messages,
        count(*) / sum(count(*)) OVER (PARTITION BY word) AS purity
    FROM (SELECT emotion, unnest(words) AS word FROM stored WHERE emotion IN (FROM emotions))
    GROUP BY emotion, word
)
SELECT emotion,
    row_number() OVER (
        PARTITION BY emotion ORDER BY purity DESC, messages DESC, word
    )::INT AS place,
    word, messages, purity
FROM pairs
WHERE messages >= 5
QUALIFY place <= 20
