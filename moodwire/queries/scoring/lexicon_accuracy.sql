WITH compared AS (
    SELECT h.emotion, matches, coalesce(l.emotion, 'neutral') AS offline,
        abs(coalesce(l.sentiment, 0) - h.sentiment) AS gap
    FROM message_history h LEFT JOIN lexicon_scores l USING (content)
    WHERE h.sentiment BETWEEN -1 AND 1 AND h.emotion IN (FROM emotions)
)
SELECT emotion, count(*) AS messages, count(matches) AS covered,
    count(*) FILTER (offline = emotion) AS hits,
    (SELECT count(*) FROM compared other WHERE other.offline = c.emotion) AS predicted,
    avg(gap) AS mean_abs_error
FROM compared c
GROUP BY emotion
