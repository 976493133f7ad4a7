WITH lines AS (
    SELECT *,
        try_cast(payload ->> 'timestamp' AS TIMESTAMPTZ) AS timestamp,
        try_cast(payload ->> 'sentiment' AS DOUBLE) AS s,
        payload ->> 'emotion' AS emotion,
        [
            if(contains('!*''()', letter), letter, url_encode(letter))
                FOR letter IN string_split(emotion, '')
        ] AS escaped
    FROM scored_records
)
SELECT record_id, timestamp, payload ->> 'chatter_name' AS chatter_name,
    strftime(timestamp AT TIME ZONE 'Europe/Paris', '%H:%M:%S') AS clock,
    emotion,
    '/static/images/' || array_to_string(escaped, '') || '.png' AS icon,
    if(
        s < 0, 'rgb(255,' || floor(255 * (s + 1) + 0.5)::BIGINT || ',0)',
        'rgb(' || floor(255 * (1 - s) + 0.5)::BIGINT || ',255,0)'
    ) AS color,
    payload ->> 'content' AS content
FROM lines
