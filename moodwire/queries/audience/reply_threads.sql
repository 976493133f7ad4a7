WITH RECURSIVE links AS (
    SELECT r.message_id, p.message_id AS parent_id, r.sentiment, p.sentiment AS parent_sentiment
    FROM stored r
    JOIN stored p ON p.channel = r.channel AND lower(p.chatter_name) = r.addressed
    WHERE (p.micros, p.message_id) < (r.micros, r.message_id) AND r.micros - p.micros <= 600e6
    QUALIFY row_number() OVER (
        PARTITION BY r.message_id ORDER BY p.micros DESC, p.message_id DESC
    ) = 1
),
threads AS (
    SELECT message_id, parent_id, parent_id AS root_id, 1 AS depth, sentiment,
        parent_sentiment AS root_sentiment
    FROM links
    WHERE parent_id NOT IN (SELECT message_id FROM links)
    UNION ALL
    SELECT l.message_id, l.parent_id, root_id, depth + 1, l.sentiment, root_sentiment
    FROM links l JOIN threads t ON l.parent_id = t.message_id
)
SELECT * FROM threads
