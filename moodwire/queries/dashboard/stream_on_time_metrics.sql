SELECT channel, bucket_start, count(*) FILTER (NOT is_late) AS on_time,
    count(*) FILTER (is_late) AS late,
    avg(sentiment) FILTER (NOT is_late) AS avg_sentiment
FROM (SELECT *, max(micros) OVER (ORDER BY message_id) - micros > 120e6 AS is_late FROM stored)
GROUP BY ALL
