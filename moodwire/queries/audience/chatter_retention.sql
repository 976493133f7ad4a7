WITH visits AS (
    SELECT *, min(day) OVER (PARTITION BY channel, chatter_name) AS cohort_day FROM named
),
cohorts AS (
    SELECT channel, cohort_day, count(DISTINCT chatter_name) AS cohort_size FROM visits GROUP BY ALL
)
SELECT channel, cohort_day, (day - cohort_day)::INT AS day_offset,
    count(DISTINCT chatter_name) AS chatters, cohort_size,
    chatters / cohort_size AS retention
FROM visits JOIN cohorts USING (channel, cohort_day)
GROUP BY channel, cohort_day, day, cohort_size
