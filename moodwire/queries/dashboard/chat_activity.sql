SELECT channel, bucket_start, count(*) AS messages FROM stored GROUP BY ALL
