WITH judged AS (
    SELECT channel, time_bucket(INTERVAL 1 MINUTE, timestamp) AS start,
        count(*) FILTER (sentiment < 0) AS negative,
        CASE
            WHEN negative * 10 >= count(*) * 6 THEN true
            WHEN negative * 10 <= count(*) * 3 THEN false
        END AS signal
    FROM stored
    WHERE channel IS NOT NULL AND sentiment BETWEEN -1 AND 1
    GROUP BY 1, 2
    HAVING count(*) >= 3
),
states AS (
    SELECT *, last_value(signal IGNORE NULLS) OVER w AS is_open,
        count(*) FILTER (NOT signal) OVER w AS alert,
        lead(start) OVER w AS next_start
    FROM judged
    WINDOW w AS (PARTITION BY channel ORDER BY start)
)
SELECT channel, min(start) AS opened_at, arg_max_null(next_start, start) AS closed_at,
    count(*) AS minutes,
    sum(negative)::BIGINT AS negative_messages
FROM states
WHERE is_open
GROUP BY channel, alert
