SELECT channel, make_timestamp(epoch_us(timestamp))::DATE AS day, count(*) AS messages,
    avg(coalesce(sentiment, 0)) AS avg_sentiment
FROM raw_messages LEFT JOIN lexicon_scores USING (content)
WHERE message_id NOT IN (
    SELECT message_id FROM message_tokens WHERE token IN (SELECT name FROM listed_emotes)
)
GROUP BY ALL
