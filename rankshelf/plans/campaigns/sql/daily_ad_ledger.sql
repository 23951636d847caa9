WITH periods AS (
    SELECT *, coalesce(ends_at, (SELECT max(created_at) + INTERVAL 1 HOUR FROM positions)) AS until FROM ad_campaigns
), campaign_days AS (
    SELECT *, unnest(range(starts_at::DATE::TIMESTAMP, until, INTERVAL 1 DAY)) AS midnight
    FROM periods WHERE until > starts_at
), spent AS (
    SELECT
        brand, midnight::DATE AS day, count(*) AS campaigns, count(*) - count(spend) AS unbilled,
        sum(
            spend::DOUBLE * (epoch_us(least(until, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(starts_at, midnight)))
            / (epoch_us(until) - epoch_us(starts_at))
        ) AS spend
    FROM campaign_days GROUP BY ALL
), marked AS (
    SELECT
        brand, created_at::DATE AS day, position,
        EXISTS (
            FROM ad_campaigns c
            WHERE p.brand = c.brand AND p.query = c.query AND (c.name IS NULL OR p.name = c.name)
                AND (c.city IS NULL OR p.city = c.city)
                AND created_at >= starts_at AND (ends_at IS NULL OR created_at < ends_at)
        ) AS is_paid
    FROM positions p WHERE brand IS NOT NULL AND created_at IS NOT NULL
), seen AS (
    SELECT
        brand, day, count(*) FILTER (is_paid) AS paid, count(*) FILTER (NOT is_paid) AS organic,
        avg(position) FILTER (is_paid) AS paid_avg_position, avg(position) FILTER (NOT is_paid) AS organic_avg_position
    FROM marked GROUP BY ALL
)
SELECT
    brand, day, coalesce(campaigns, 0) AS campaigns, coalesce(unbilled, 0) AS unbilled, coalesce(spend, 0) AS spend,
    coalesce(paid, 0) AS paid, coalesce(organic, 0) AS organic, paid_avg_position, organic_avg_position
FROM spent FULL JOIN seen USING (brand, day)
