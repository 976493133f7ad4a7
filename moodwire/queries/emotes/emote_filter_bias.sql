SELECT channel,
    count(*) FILTER (NOT has_emote) AS kept,
    count(*) FILTER (has_emote) AS dropped,
    avg(sentiment) FILTER (NOT has_emote) AS kept_sentiment,
    avg(sentiment) FILTER (has_emote) AS dropped_sentiment,
    avg(sentiment) AS overall_sentiment
FROM (SELECT *, message_id IN (SELECT message_id FROM scoped_emotes) AS has_emote FROM raw_messages)
JOIN usable_replies USING (message_id)
GROUP BY channel
