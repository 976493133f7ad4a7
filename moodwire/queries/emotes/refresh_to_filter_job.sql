WITH messages AS (
    SELECT *, make_timestamp(epoch_us(timestamp))::DATE AS release_day FROM raw_messages
),
latest AS (
    SELECT release_day, channel, provider, response_id, entries[1] ->> 'id' AS first_id
    FROM provider_replies SEMI JOIN watched_channels USING (channel)
    JOIN (SELECT DISTINCT release_day FROM messages)
        ON make_timestamp(epoch_us(fetched_at)) < release_day
    QUALIFY row_number() OVER (
        PARTITION BY release_day, channel, provider ORDER BY fetched_at DESC, response_id DESC
    ) = 1
),
usable AS (
    SELECT release_day, response_id FROM latest
    QUALIFY provider = 'global' OR bool_or(provider = 'lookup' AND first_id IS NOT NULL) OVER (
        PARTITION BY release_day, channel
    )
),
released AS (
    SELECT DISTINCT release_day, name FROM usable JOIN catalogue_entries USING (response_id)
),
sizes AS (SELECT release_day, count(*) AS names FROM released GROUP BY ALL),
with_emotes AS (
    SELECT message_id
    FROM (SELECT message_id, release_day, unnest(tokens) AS name FROM messages)
    SEMI JOIN released USING (release_day, name)
)
SELECT message_id, timestamp, text AS value, release_day, coalesce(names, 0) AS release_names
FROM messages ANTI JOIN with_emotes USING (message_id) LEFT JOIN sizes USING (release_day)
