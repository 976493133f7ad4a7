WITH latest AS (
    SELECT * FROM provider_replies SEMI JOIN watched_channels USING (channel)
    QUALIFY row_number() OVER (
        PARTITION BY channel, provider ORDER BY fetched_at DESC, response_id DESC
    ) = 1
),
ids AS (SELECT channel, entries[1] ->> 'id' AS channel_id FROM latest WHERE provider = 'lookup')
SELECT channel, name, min(provider) AS provider, channel_id
FROM catalogue_entries e SEMI JOIN latest USING (response_id) LEFT JOIN ids USING (channel)
WHERE e.provider = 'global' OR channel_id IS NOT NULL
GROUP BY ALL
