WITH troubled AS (
    SELECT time_bucket(INTERVAL 5 MINUTES, received_at) AS start, count(*) AS calls,
        count(*) FILTER (status IS DISTINCT FROM 200) AS failed_calls,
        count(*) FILTER (status = 429) AS rate_limited,
        count(*) - count(status) AS timeouts
    FROM model_responses
    GROUP BY start
    HAVING failed_calls >= 3 AND 2 * failed_calls > calls
)
SELECT min(start) AS started_at, max(start) + INTERVAL 5 MINUTES AS ended_at,
    sum(calls)::BIGINT AS calls, sum(failed_calls)::BIGINT AS failed_calls,
    sum(rate_limited)::BIGINT AS rate_limited, sum(timeouts)::BIGINT AS timeouts
FROM (SELECT *, epoch(start) / 300 - row_number() OVER (ORDER BY start) AS outage FROM troubled)
GROUP BY outage
