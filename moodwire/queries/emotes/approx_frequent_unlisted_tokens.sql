SELECT token, count(*) AS uses, sum(count(*)) OVER ()::BIGINT AS total
FROM message_tokens ANTI JOIN listed_emotes ON token = name
GROUP BY token
QUALIFY uses * 2000 >= total
