-- uses: ranked_cards
WITH hours AS (
    SELECT
        date_trunc('hour', created_at) AS hour, city, count(DISTINCT (created_at, query)) AS searches,
        count(*) AS cards,
        count(*) FILTER (brand IN (SELECT brand FROM watch_brands)) AS tracked_cards
    FROM ranked_cards
    GROUP BY 1, 2
)
SELECT *, tracked_cards / cards AS measured_share, tracked_cards / (200 * searches) AS assumed_share FROM hours
