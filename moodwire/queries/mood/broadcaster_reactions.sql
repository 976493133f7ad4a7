SELECT b.message_id, b.channel, b.timestamp,
    count(*) FILTER (a.micros < b.micros) AS messages_before,
    count(*) FILTER (a.micros > b.micros) AS messages_after,
    avg(a.sentiment) FILTER (a.micros < b.micros) AS sentiment_before,
    avg(a.sentiment) FILTER (a.micros > b.micros) AS sentiment_after
FROM stored b
LEFT JOIN stored a
    ON a.channel = b.channel AND a.is_broadcaster IS NOT TRUE AND abs(a.micros - b.micros) <= 300e6
WHERE b.is_broadcaster AND b.channel IS NOT NULL
GROUP BY ALL
