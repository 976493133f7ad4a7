SELECT channel, name, min(provider) AS provider FROM catalogue_entries GROUP BY ALL
