WITH answers AS (
    SELECT created_at, city, status, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM geo_responses
    QUALIFY row_number() OVER (PARTITION BY created_at, city ORDER BY lookup_id DESC) = 1
), wanted AS (
    SELECT DISTINCT city, unnest((SELECT list(DISTINCT created_at) FROM geo_responses)) AS created_at FROM watch_cities
), classified AS (
    SELECT
        *,
        CASE
            WHEN latitude IS NULL THEN 'unknown_city'
            WHEN status IS NULL THEN 'no_answer'
            WHEN status <> 200 THEN 'bad_status'
            WHEN json_type(doc, '$.xinfo') = 'VARCHAR' AND (doc ->> '$.xinfo') <> '' THEN 'resolved'
            ELSE 'no_xinfo'
        END AS outcome
    FROM wanted LEFT JOIN gazetteer USING (city) LEFT JOIN answers USING (created_at, city)
)
SELECT
    created_at, city, latitude, longitude, CASE WHEN outcome = 'resolved' THEN doc ->> '$.xinfo' END AS xinfo, outcome
FROM classified
