WITH summed AS (
    SELECT message_id,
        CASE
            WHEN is_blank THEN 'blank'
            WHEN length(content) > 500 THEN 'failed'
            ELSE 'scored'
        END AS outcome,
        list_sum(
            [('0x' || byte)::INT FOR byte IN regexp_extract_all(hex(encode(content)), '..')]
        )::BIGINT AS checksum
    FROM raw_messages
)
SELECT message_id,
    (
        CASE outcome WHEN 'blank' THEN 0 WHEN 'scored' THEN (checksum % 9 - 4) / 4 END
    )::FLOAT AS sentiment,
    CASE outcome
        WHEN 'blank' THEN 'neutral'
        WHEN 'scored' THEN [
            'happy', 'sad', 'angry', 'neutral', 'surprised', 'disgusted', 'fearful'
        ][checksum % 7 + 1]
    END AS emotion,
    outcome
FROM summed
