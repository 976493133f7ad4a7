SELECT h.emotion AS stored_emotion, n.emotion AS new_emotion, count(*) AS messages,
    count(*) / sum(count(*)) OVER (PARTITION BY h.emotion) AS share,
    avg(abs(h.sentiment::DOUBLE - n.sentiment::DOUBLE)) AS mean_abs_gap
FROM message_history h JOIN new_scores n USING (message_id)
GROUP BY h.emotion, n.emotion
