SELECT channel,
    row_number() OVER (PARTITION BY channel ORDER BY count(*) DESC, chatter_name)::INT AS place,
    chatter_name,
    count(*) AS messages, count(*) / sum(count(*)) OVER (PARTITION BY channel) AS share,
    avg(sentiment) AS avg_sentiment
FROM named
GROUP BY channel, chatter_name
QUALIFY place <= 10
