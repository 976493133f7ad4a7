WITH RECURSIVE links AS (
    SELECT lower(chatter_name) AS source, addressed AS target, count(*) AS weight,
        count(*) / sum(count(*)) OVER (PARTITION BY source) AS portion
    FROM stored
    WHERE source <> target
    GROUP BY source, target
),
names AS (
    SELECT name, sum(weight)::BIGINT AS mentions, min(weight) > 0 AS dangles, count(*) OVER () AS n
    FROM (SELECT target AS name, weight FROM links UNION ALL SELECT source, 0 FROM links)
    GROUP BY name
),
ranks AS (
    SELECT 0 AS step, name, dangles, 1 / n AS influence FROM names
    UNION ALL
    SELECT step + 1, t.name, t.dangles,
        0.15 / n + 0.85 * (
            sum(portion * influence) + sum(sum(if(r.dangles, influence, 0))) OVER () / n
        )
    FROM ranks r
    JOIN (SELECT source, target, portion FROM links UNION ALL SELECT name, name, 0 FROM names)
        ON source = r.name
    JOIN names t ON t.name = target
    WHERE step < 20
    GROUP BY step, t.name, t.dangles, n
)
SELECT name, mentions, influence FROM ranks JOIN names USING (name) WHERE step = 20
