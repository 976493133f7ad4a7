WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
judged AS (
    SELECT *,
           max(page_id) OVER copies AS response,
           strlen(payload) >= 1000
               AND row_number() OVER (copies ORDER BY page_id DESC NULLS LAST) > 1 AS revisits
    FROM payloads
    WINDOW copies AS (PARTITION BY payload)
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha1(payload) AS payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN response END AS refers_to
FROM judged
