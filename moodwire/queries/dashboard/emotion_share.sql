SELECT channel, emotion, count(*) AS messages,
    count(*) / sum(count(*)) OVER (PARTITION BY channel) AS share
FROM stored
GROUP BY channel, emotion
