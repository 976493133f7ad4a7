WITH RECURSIVE aliases AS (
    SELECT DISTINCT emote_id, name
    FROM catalogue_entries
    WHERE provider = 'third_party' AND emote_id <> ''
),
links AS (
    SELECT DISTINCT a.name AS source, b.name AS target
    FROM aliases a JOIN aliases b USING (emote_id)
),
reachable AS (
    SELECT source, target FROM links
    UNION
    SELECT r.source, l.target FROM reachable r JOIN links l ON l.source = r.target
)
SELECT source AS name, min(target) AS family, count(DISTINCT target) AS family_names,
    count(DISTINCT emote_id) AS family_images
FROM reachable JOIN aliases ON aliases.name = target
GROUP BY source
