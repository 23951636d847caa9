WITH periods AS (
    SELECT *, coalesce(ends_at, 'infinity'::TIMESTAMP) AS until FROM ad_campaigns
), counted AS (
    SELECT
        *,
        (SELECT count(*) FROM (SELECT DISTINCT created_at FROM positions)
         WHERE created_at >= c.starts_at AND created_at < c.until) AS runs,
        (SELECT count(DISTINCT created_at) FROM positions p
         WHERE p.brand = c.brand AND p.query = c.query AND (c.name IS NULL OR p.name = c.name)
            AND (c.city IS NULL OR p.city = c.city) AND created_at >= c.starts_at AND created_at < c.until) AS runs_shown,
        (SELECT count(*) FROM periods o
         WHERE o.campaign_id <> c.campaign_id AND o.brand = c.brand AND o.query = c.query
            AND coalesce(o.name = c.name, true) AND coalesce(o.city = c.city, true)
            AND greatest(o.starts_at, c.starts_at) < least(o.until, c.until)) AS "overlaps"
    FROM periods c
)
SELECT
    campaign_id, runs, runs_shown, "overlaps",
    CASE
        WHEN until <= starts_at THEN 'bad_period'
        WHEN runs = 0 THEN 'no_runs'
        WHEN runs_shown > 0 THEN 'shown'
        WHEN brand NOT IN (FROM watch_brands) THEN 'unwatched_brand'
        WHEN query NOT IN (FROM watch_queries) THEN 'unwatched_phrase'
        WHEN city IS NOT NULL AND city NOT IN (FROM watch_cities) THEN 'unwatched_city'
        ELSE 'never_shown'
    END AS verdict
FROM counted
