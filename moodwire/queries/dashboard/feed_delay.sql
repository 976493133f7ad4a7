WITH messages AS (
    SELECT min(written) AS arrived, epoch_us(min(published_at)) - epoch_us(min(written)) AS delay
    FROM (SELECT *, try_cast(payload ->> 'timestamp' AS TIMESTAMPTZ) AS written FROM scored_records)
    WHERE message_id IS NOT NULL AND written IS NOT NULL
    GROUP BY message_id
)
SELECT time_bucket(INTERVAL 1 HOUR, arrived) AS hour_start, count(*) AS messages,
    avg(floor(delay / 1000)) AS mean_delay_ms,
    floor(max(delay) / 1000)::BIGINT AS max_delay_ms,
    count(*) FILTER (delay > 30e6) AS over_target
FROM messages
GROUP BY ALL
