WITH copies AS (
    SELECT *, row_number() OVER same AS place, avg(sentiment) OVER same AS own_sentiment
    FROM stored
    WINDOW same AS (PARTITION BY channel, chatter_name, timestamp, content)
)
SELECT channel, day, count(*) AS stored_rows, count(*) FILTER (place > 1) AS replays,
    avg(sentiment) AS stored_sentiment,
    avg(own_sentiment) FILTER (place = 1) AS corrected_sentiment
FROM copies
GROUP BY ALL
