WITH catalogues AS (
    SELECT channel, provider, fetched_at, names FROM good_catalogues
    QUALIFY row_number() OVER (
        PARTITION BY channel, provider, fetched_at ORDER BY response_id DESC
    ) = 1
),
in_force AS (
    SELECT message_id, tokens, count(names)::INT AS catalogues,
        flatten(list(coalesce(names, []))) AS names
    FROM (SELECT *, unnest(['channel', 'global', 'third_party']) AS provider FROM raw_messages) m
    ASOF LEFT JOIN catalogues c
        ON m.channel = c.channel AND m.provider = c.provider AND m.timestamp >= c.fetched_at
    GROUP BY ALL
)
SELECT message_id, catalogues,
    len([token FOR token IN tokens IF list_contains(names, token)])::INT AS emote_tokens,
    emote_tokens = 0 AS kept
FROM in_force
