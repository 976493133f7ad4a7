SELECT word, avg(sentiment) AS score, arg_max(emotion, votes) AS emotion, count(*) AS messages,
    word NOT IN (SELECT word FROM sentiment_lexicon) AS is_new
FROM (
    SELECT *, count(*) OVER (PARTITION BY word, emotion) AS votes
    FROM (
        SELECT unnest(words) AS word, sentiment, emotion
        FROM stored
        WHERE sentiment BETWEEN -1 AND 1 AND emotion IN (FROM emotions)
    )
)
GROUP BY word
HAVING count(*) >= 5 AND max(votes) * 2 > count(*)
