-- Intermediate tables that every defining statement may use. DuckDB skips the unused ones.
WITH raw_records AS (
    SELECT *,
        CASE
            WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text::JSON, NULL)
        END AS payload
    FROM (
        SELECT message_id, key, timestamp, try(decode(value)) AS text, count(*) AS deliveries
        FROM chat_records
        GROUP BY ALL
    )
),
raw_messages AS (
    SELECT *,
        regexp_extract_all(coalesce(content, ''), '[^ \t\n\x0B\f\r]+') AS tokens,
        regexp_full_match(coalesce(content, ''), '[\t-\r\x1C-\x1F\x85\p{Z}]*') AS is_blank
    FROM (
        SELECT *,
            payload ->> 'channel' AS channel,
            payload ->> 'chatter_name' AS chatter_name,
            payload ->> 'content' AS content
        FROM raw_records
    )
),
message_tokens AS (
    SELECT message_id, channel, chatter_name, timestamp, unnest(tokens) AS token FROM raw_messages
),
listed_emotes AS (
    SELECT DISTINCT channel, name FROM emote_dictionary WHERE name <> ''
),
scoped_emotes AS (
    SELECT DISTINCT t.message_id, t.channel, t.timestamp, e.name
    FROM message_tokens t
    JOIN listed_emotes e ON e.name = t.token AND (e.channel IS NULL OR e.channel = t.channel)
),
complete_files AS (
    SELECT file_id, written_at,
        [
            item ->> '$' FOR item IN json_extract(body, '$[*]') IF json_type(item) = 'VARCHAR'
        ] AS names
    FROM dictionary_files
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END
),
flat_names AS (
    SELECT unnest(names) AS name
    FROM (SELECT names FROM complete_files ORDER BY written_at DESC, file_id DESC LIMIT 1)
),
landed_requests AS (
    SELECT *,
        CASE
            WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload::JSON, NULL)
        END AS request
    FROM ingest_requests
),
scored_records AS (
    SELECT record_id, message_id, published_at, text::JSON AS payload
    FROM (SELECT DISTINCT *, try(decode(value)) AS text FROM enriched_records)
    WHERE CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' END
),
provider_replies AS (
    SELECT *,
        CASE
            WHEN status = 200 AND json_type(listing) = 'ARRAY' THEN json_extract(listing, '$[*]')
        END AS entries
    FROM (
        SELECT *,
            CASE
                WHEN json_valid(body) THEN json_extract(
                    body, if(provider = 'third_party', '$.emote_set.emotes', '$.data')
                )
            END AS listing
        FROM provider_responses
    )
),
good_catalogues AS (
    SELECT *,
        list_distinct([entry ->> 'name' FOR entry IN entries IF (entry ->> 'name') <> '']) AS names
    FROM provider_replies
    WHERE provider IN ('channel', 'global', 'third_party') AND entries IS NOT NULL
),
catalogue_entries AS (
    SELECT response_id, (place - 1)::INT AS position, channel, provider, entry ->> 'id' AS emote_id,
        entry ->> 'name' AS name
    FROM (
        SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
        FROM good_catalogues
    )
    WHERE name <> ''
),
emotions AS (
    SELECT unnest(
        ['happy', 'sad', 'angry', 'neutral', 'surprised', 'disgusted', 'fearful']
    ) AS emotion
),
model_replies AS (
    SELECT *, CASE
        WHEN status IS DISTINCT FROM 200 THEN 'call_failed'
        WHEN text IS NULL THEN 'bad_body'
        WHEN reply IS NULL THEN 'not_json'
        WHEN (reply ->> 'sentiment') IS NULL OR emotion IS NULL THEN 'missing_key'
        WHEN (sentiment BETWEEN -1 AND 1) IS NOT TRUE THEN 'bad_sentiment'
        WHEN emotion NOT IN (FROM emotions) THEN 'bad_emotion'
    END AS score_error
    FROM (
        SELECT *,
            CASE WHEN json_valid(body) THEN body ->> '$.choices[0].message.content' END AS text,
            CASE
                WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text::JSON, NULL)
            END AS reply,
            try_cast(reply ->> 'sentiment' AS DOUBLE) AS sentiment,
            reply ->> 'emotion' AS emotion
        FROM model_responses
    )
),
usable_replies AS (
    SELECT message_id, sentiment::FLOAT AS sentiment, emotion
    FROM model_replies
    WHERE score_error IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY message_id ORDER BY received_at DESC, response_id DESC
    ) = 1
),
unpacked_scores AS (
    SELECT *,
        string_split(packed, ', ') AS pieces,
        CASE
            WHEN regexp_full_match(pieces[1], '[ 0-9.eE+-]+') THEN try_cast(pieces[1] AS DOUBLE)
        END AS sentiment,
        pieces[2] AS emotion
    FROM packed_scores
),
new_scores AS (
    SELECT message_id, score_id, sentiment::FLOAT AS sentiment, emotion
    FROM unpacked_scores
    WHERE sentiment BETWEEN -1 AND 1 AND emotion IN (FROM emotions)
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY scored_at DESC, score_id DESC) = 1
),
lexicon_scores AS (
    SELECT content, sum(uses)::INT AS matches, sum(total) / sum(uses) AS sentiment,
        first(emotion ORDER BY uses DESC, emotion) AS emotion
    FROM (
        SELECT content, emotion, count(*) AS uses, sum(score) AS total
        FROM (
            SELECT content, unnest(regexp_extract_all(lower(content), '\p{L}+')) AS word
            FROM (
                SELECT content FROM raw_messages
                UNION SELECT content FROM message_history
                UNION SELECT request ->> 'content' FROM landed_requests
            )
        )
        JOIN sentiment_lexicon USING (word)
        GROUP BY ALL
    )
    GROUP BY content
),
stored AS (
    SELECT *,
        epoch_us(timestamp) AS micros,
        time_bucket(INTERVAL 30 SECONDS, timestamp) AS bucket_start,
        make_timestamp(epoch_us(timestamp))::DATE AS day,
        list_distinct(regexp_extract_all(lower(content), '\p{L}+')) AS words,
        nullif(lower(regexp_extract(content, '^@([\p{L}0-9_]+)', 1)), '') AS addressed
    FROM message_history
),
named AS (
    SELECT * FROM stored WHERE channel IS NOT NULL AND chatter_name IS NOT NULL
),
audiences AS (
    SELECT *, count(*) OVER (PARTITION BY channel) AS audience
    FROM (SELECT DISTINCT channel, chatter_name FROM named WHERE NOT is_mod)
),
channel_pairs AS (
    SELECT a.channel AS channel_a, b.channel AS channel_b, count(*) AS shared,
        a.audience AS audience_a, b.audience AS audience_b,
        count(*) / (a.audience + b.audience - count(*)) AS jaccard
    FROM audiences a JOIN audiences b ON a.chatter_name = b.chatter_name AND a.channel < b.channel
    GROUP BY a.channel, b.channel, a.audience, b.audience
    HAVING count(*) >= 2
)
