SELECT e.channel, e.name, count(token) AS uses, count(DISTINCT message_id) AS messages,
    count(DISTINCT chatter_name) AS chatters, max(timestamp) AS last_used,
    row_number() OVER (PARTITION BY e.channel ORDER BY count(token) DESC, e.name)::INT AS usage_rank
FROM listed_emotes e
LEFT JOIN message_tokens t ON t.token = e.name AND (e.channel IS NULL OR e.channel = t.channel)
GROUP BY e.channel, e.name
