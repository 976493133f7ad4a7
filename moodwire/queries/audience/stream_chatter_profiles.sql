SELECT channel, chatter_name, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
    count(*) AS messages,
    avg(sentiment) AS avg_sentiment,
    any_value(is_subscriber ORDER BY micros DESC, message_id DESC) AS is_subscriber,
    any_value(is_mod ORDER BY micros DESC, message_id DESC) AS is_mod,
    any_value(is_vip ORDER BY micros DESC, message_id DESC) AS is_vip
FROM named
GROUP BY ALL
