SELECT channel, provider, count(*) AS fetches, count(*) - count(entries) AS failures,
    max(fetched_at) AS last_fetched_at,
    max(fetched_at) FILTER (entries IS NOT NULL) AS last_good_at,
    last(entries IS NULL ORDER BY fetched_at, response_id) AS failing
FROM provider_replies
WHERE provider IN ('channel', 'global', 'third_party')
GROUP BY ALL
