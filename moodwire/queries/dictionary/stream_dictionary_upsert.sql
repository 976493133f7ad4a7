WITH latest AS (
    SELECT if(provider = 'global', NULL, channel) AS owner, provider, response_id, names
    FROM good_catalogues
    QUALIFY row_number() OVER (
        PARTITION BY owner, provider ORDER BY fetched_at DESC, response_id DESC
    ) = 1
)
SELECT *, NOT EXISTS (
    FROM emote_dictionary d
    WHERE d.channel IS NOT DISTINCT FROM n.channel AND d.provider = n.provider AND d.name = n.name
) AS added
FROM (SELECT owner AS channel, provider, unnest(names) AS name, response_id FROM latest) n
UNION
SELECT channel, provider, name, NULL, false
FROM emote_dictionary d
ANTI JOIN latest l ON l.owner IS NOT DISTINCT FROM d.channel AND l.provider = d.provider
WHERE name <> ''
