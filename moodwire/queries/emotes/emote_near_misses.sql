WITH passed AS (
    SELECT *,
        rtrim(
            translate(token, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '.,!?'
        ) AS loose
    FROM message_tokens ANTI JOIN scoped_emotes USING (message_id)
),
names AS (
    SELECT *,
        rtrim(
            translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '.,!?'
        ) AS loose
    FROM listed_emotes
)
SELECT token, name, count(DISTINCT message_id) AS messages, count(DISTINCT p.channel) AS channels
FROM passed p
JOIN names n ON p.loose = n.loose AND p.loose <> '' AND (n.channel IS NULL OR n.channel = p.channel)
GROUP BY ALL
