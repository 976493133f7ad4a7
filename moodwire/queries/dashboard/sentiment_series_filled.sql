WITH buckets AS (
    SELECT channel, epoch_ms(bucket_start) // 30000 AS slot, count(*) AS messages,
        count(sentiment) AS scored, sum(sentiment) AS total
    FROM stored
    WHERE channel IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT channel, unnest(range(slot, if(next_slot - slot <= 30, next_slot, slot + 1))) AS slot
    FROM (SELECT *, lead(slot) OVER (PARTITION BY channel ORDER BY slot) AS next_slot FROM buckets)
)
SELECT channel, to_timestamp(slot * 30) AS bucket_start, coalesce(messages, 0) AS messages,
    total / scored AS avg_sentiment,
    sum(total) OVER recent / sum(scored) OVER recent AS smoothed_sentiment
FROM grid LEFT JOIN buckets USING (channel, slot)
WINDOW recent AS (PARTITION BY channel ORDER BY slot RANGE 29 PRECEDING)
