WITH RECURSIVE links AS (
    SELECT unnest([channel_a, channel_b]) AS source, unnest([channel_b, channel_a]) AS target
    FROM channel_pairs
    WHERE shared * 20 >= audience_a + audience_b - shared
),
reachable AS (
    SELECT channel, audience, channel AS other FROM audiences
    UNION
    SELECT channel, audience, target FROM reachable JOIN links ON source = other
)
SELECT channel, audience, min(other) AS community, count(*) AS community_size
FROM reachable
GROUP BY ALL
