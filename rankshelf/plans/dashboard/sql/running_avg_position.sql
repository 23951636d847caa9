WITH running AS (
    SELECT
        brand || ' ' || name AS product, query, created_at::DATE AS day,
        avg(position) OVER (PARTITION BY product, query ORDER BY day NULLS LAST) AS running_avg
    FROM positions
)
SELECT product, query, day, count(*) AS impressions, max(running_avg) AS running_avg FROM running GROUP BY ALL
