WITH members AS (
    SELECT timestamp, member.key AS field, arg_max(member.type, member.id) AS kind
    FROM raw_records, json_each(payload) AS member
    GROUP BY message_id, timestamp, field
)
SELECT field,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS records,
    count(*) / (SELECT count(payload) FROM raw_records) AS share,
    min(timestamp) AS first_seen,
    max(timestamp) AS last_seen,
    (json_type = 'string' AND field IN ('channel', 'timestamp', 'chatter_name', 'content'))
        OR (
            json_type = 'boolean'
                AND field IN ('is_broadcaster', 'is_mod', 'is_subscriber', 'is_vip')
        ) AS expected
FROM members
GROUP BY 1, 2
