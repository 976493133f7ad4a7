WITH lookups AS (
    SELECT * FROM provider_replies WHERE provider = 'lookup'
    QUALIFY row_number() OVER (PARTITION BY channel ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT channel, entries[1] ->> 'id' AS channel_id,
    CASE
        WHEN channel_id IS NOT NULL THEN 'ok'
        WHEN len(entries) = 0 THEN 'not_found'
        WHEN lookups.status = 401 THEN 'auth_error'
        ELSE 'api_error'
    END AS status
FROM (SELECT DISTINCT channel FROM watched_channels WHERE channel IS NOT NULL)
LEFT JOIN lookups USING (channel)
