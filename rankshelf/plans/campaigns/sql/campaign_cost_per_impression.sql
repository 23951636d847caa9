WITH credited AS (
    SELECT campaign_id, position
    FROM (SELECT *, row_number() OVER () AS impression FROM positions) p
    JOIN ad_campaigns c
        ON p.brand = c.brand AND p.query = c.query AND (c.name IS NULL OR p.name = c.name)
            AND (c.city IS NULL OR p.city = c.city)
        AND created_at >= starts_at AND (ends_at IS NULL OR created_at < ends_at)
    QUALIFY row_number() OVER (PARTITION BY impression ORDER BY starts_at DESC, campaign_id DESC) = 1
)
SELECT
    c.campaign_id, spend, count(credited.campaign_id) AS impressions, count(*) FILTER (position <= 10) AS top_ten,
    spend / nullif(impressions, 0) AS cost_per_impression, spend / nullif(top_ten, 0) AS cost_per_top_ten
FROM ad_campaigns c LEFT JOIN credited ON credited.campaign_id = c.campaign_id
GROUP BY c.campaign_id, spend
