SELECT DISTINCT event_id, channel.name AS channel,
    strftime(make_timestamp(epoch_us(timestamp)), '%d-%m-%Y %H:%M:%S') AS timestamp,
    author.display_name AS chatter_name, author.is_broadcaster, author.is_mod, author.is_subscriber,
    author.is_vip, content
FROM chat_events e
WHERE author IS NOT NULL
    AND e.timestamp IS NOT NULL
    AND e.channel.name IN (SELECT w.channel FROM watched_channels w)
