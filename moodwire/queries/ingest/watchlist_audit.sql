WITH seen AS (
    SELECT channel.name AS name, max(timestamp) AS last_event_at
    FROM chat_events
    WHERE timestamp IS NOT NULL
    GROUP BY ALL
),
matched AS (
    SELECT channel, max(last_event_at) FILTER (name = channel) AS last_own,
        last(name ORDER BY last_event_at, name) AS likeliest
    FROM watched_channels LEFT JOIN seen ON lower(trim(name)) = lower(trim(channel))
    WHERE channel IS NOT NULL
    GROUP BY channel
)
SELECT channel,
    if(last_own IS NOT NULL, 'active', if(likeliest IS NULL, 'silent', 'misspelt')) AS status,
    last_own AS last_event_at,
    if(status = 'misspelt', likeliest, NULL) AS suggestion
FROM matched
