WITH phrases AS (
    SELECT query, count(created_at) AS impressions, max(created_at) AS last_seen
    FROM (
        SELECT query, created_at FROM positions WHERE query IS NOT NULL AND created_at IS NOT NULL
        UNION ALL SELECT query, NULL FROM watch_queries
    )
    GROUP BY query
)
SELECT
    *,
    CASE
        WHEN query NOT IN (SELECT query FROM watch_queries) THEN 'retired'
        WHEN impressions = 0 THEN 'never_hit'
        WHEN last_seen + INTERVAL 24 HOUR < (SELECT max(created_at) FROM positions) THEN 'quiet'
        ELSE 'active'
    END AS state
FROM phrases
