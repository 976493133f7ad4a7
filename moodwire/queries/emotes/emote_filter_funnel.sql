WITH fates AS (
    SELECT *, CASE
        WHEN payload IS NULL THEN 'corrupt'
        WHEN message_id IN (SELECT message_id FROM scoped_emotes) THEN 'dropped'
        WHEN is_blank THEN 'blank'
        ELSE 'to_score'
    END AS fate
    FROM raw_messages
)
SELECT channel, make_timestamp(epoch_us(timestamp))::DATE AS day,
    sum(deliveries)::BIGINT AS deliveries, count(*) AS messages,
    count(*) FILTER (fate = 'corrupt') AS corrupt,
    count(*) FILTER (fate = 'dropped') AS dropped,
    count(*) FILTER (fate = 'blank') AS blank,
    count(*) FILTER (fate = 'to_score') AS to_score
FROM fates
GROUP BY ALL
