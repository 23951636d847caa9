WITH phrases AS (SELECT DISTINCT query, replace(replace(query, ' ', ''), chr(10), '') AS sent_as FROM watch_queries)
SELECT
    query, sent_as, url_encode(query) AS encoded, regexp_matches(query, '[&#+%]') AS unsafe,
    count(*) OVER (PARTITION BY sent_as) - 1 AS collisions
FROM phrases
