WITH sides AS (
    SELECT channel, role, has_role, count(*) AS messages, avg(sentiment) AS mean,
        var_samp(sentiment) AS variance
    FROM (
        SELECT channel, sentiment, unnest(['broadcaster', 'mod', 'vip', 'subscriber']) AS role,
            unnest([is_broadcaster, is_mod, is_vip, is_subscriber]) AS has_role
        FROM stored
        WHERE channel IS NOT NULL AND sentiment BETWEEN -1 AND 1
    )
    GROUP BY ALL
)
SELECT channel, role, own.messages, own.mean AS avg_sentiment,
    coalesce(other.messages, 0) AS other_messages,
    other.mean AS other_sentiment,
    sqrt(own.variance / own.messages + other.variance / other.messages) AS std_error
FROM (FROM sides WHERE has_role) own
LEFT JOIN (FROM sides WHERE NOT has_role) other USING (channel, role)
