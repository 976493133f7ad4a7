SELECT topic, partition_no,
    lag(record_offset) OVER (
        PARTITION BY topic, partition_no ORDER BY record_offset
    ) + 1 AS first_missing,
    record_offset - 1 AS last_missing,
    record_offset - first_missing AS missing,
    resumed_at
FROM (
    SELECT topic, partition_no, record_offset, min(timestamp) AS resumed_at
    FROM chat_records
    GROUP BY ALL
)
QUALIFY missing > 0
