WITH verdicts AS (
    SELECT channel,
        message_id IN (
            SELECT message_id FROM message_tokens JOIN flat_names ON token = name
        ) AS flat,
        message_id IN (SELECT message_id FROM scoped_emotes) AS scoped
    FROM raw_messages
)
SELECT channel, count(*) AS messages,
    count(*) FILTER (flat AND scoped) AS dropped_by_both,
    count(*) FILTER (flat AND NOT scoped) AS flat_only,
    count(*) FILTER (scoped AND NOT flat) AS scoped_only,
    count(*) FILTER (NOT flat AND NOT scoped) AS kept_by_both
FROM verdicts
GROUP BY channel
