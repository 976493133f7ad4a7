SELECT channel, max(timestamp) AS last_seen, count(*) AS messages, sum(weight) AS heat,
    sum(weight * sentiment) / sum(weight) AS mood
FROM (
    SELECT *, pow(0.5, (max(micros) OVER (PARTITION BY channel) - micros) / 900e6) AS weight
    FROM stored
    WHERE channel IS NOT NULL AND sentiment BETWEEN -1 AND 1
)
GROUP BY channel
