WITH periods AS (
    SELECT *, coalesce(ends_at, (SELECT max(created_at) + INTERVAL 1 HOUR FROM positions)) AS until FROM ad_campaigns
)
SELECT
    campaign_id,
    count(position) FILTER (created_at < starts_at) AS n_before,
    avg(position) FILTER (created_at < starts_at) AS avg_before,
    count(position) FILTER (created_at >= starts_at) AS n_during,
    avg(position) FILTER (created_at >= starts_at) AS avg_during,
    avg_before / nullif(avg_during, 0) AS lift
FROM periods c
LEFT JOIN positions p
    ON p.brand = c.brand AND p.query = c.query AND (c.name IS NULL OR p.name = c.name)
        AND (c.city IS NULL OR p.city = c.city)
    AND until > starts_at AND created_at < until AND epoch_us(created_at) >= 2 * epoch_us(starts_at) - epoch_us(until)
GROUP BY campaign_id
