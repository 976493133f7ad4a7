SELECT message_id, channel, timestamp, coalesce(n.sentiment, h.sentiment) AS sentiment,
    coalesce(n.emotion, h.emotion) AS emotion, score_id
FROM message_history h LEFT JOIN new_scores n USING (message_id)
