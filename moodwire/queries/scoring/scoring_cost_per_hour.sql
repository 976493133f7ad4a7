WITH calls AS (
    SELECT *,
        row_number() OVER (PARTITION BY message_id ORDER BY received_at, response_id) AS attempt,
        CASE WHEN json_valid(body) THEN body -> 'usage' END AS usage,
        coalesce(try_cast(usage ->> 'prompt_tokens' AS BIGINT), 0) AS prompt,
        coalesce(try_cast(usage ->> 'completion_tokens' AS BIGINT), 0) AS completion
    FROM model_responses
)
SELECT channel, time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start, count(*) AS calls,
    count(*) FILTER (status IS DISTINCT FROM 200) AS failed_calls,
    count(*) FILTER (attempt > 1) AS repeat_calls,
    sum(prompt)::BIGINT AS prompt_tokens,
    sum(completion)::BIGINT AS completion_tokens,
    (sum(prompt) * 0.5 + sum(completion) * 1.5) / 1e6 AS cost_usd
FROM calls LEFT JOIN raw_messages USING (message_id)
GROUP BY ALL
