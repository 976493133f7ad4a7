WITH numbered AS (
    SELECT channel, provider, response_id, fetched_at, names, row_number() OVER w AS place,
        lead(fetched_at) OVER w AS next_fetch
    FROM good_catalogues
    WHERE provider <> 'global'
    WINDOW w AS (PARTITION BY channel, provider ORDER BY fetched_at, response_id)
),
listings AS (
    SELECT *, place - row_number() OVER (PARTITION BY channel, provider, name ORDER BY place) AS run
    FROM (SELECT * EXCLUDE (names), unnest(names) AS name FROM numbered)
)
SELECT channel, provider, name, arg_min(response_id, place) AS first_response_id,
    min(fetched_at) AS valid_from,
    arg_max_null(next_fetch, place) AS valid_to, count(*) AS responses
FROM listings
GROUP BY channel, provider, name, run
