SELECT message_id, coalesce(matches, 0) AS matches, coalesce(sentiment, 0)::FLOAT AS sentiment,
    coalesce(emotion, 'neutral') AS emotion
FROM raw_messages LEFT JOIN lexicon_scores USING (content)
