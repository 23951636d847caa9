WITH weeks AS (
    SELECT
        brand, date_trunc('week', created_at)::DATE AS week, count(*) FILTER (position <= 10) AS top_ten,
        count(*) FILTER (position BETWEEN 11 AND 100) AS rest_of_page_one, count(*) FILTER (position > 100) AS deeper,
        sum(1 / position) AS visibility
    FROM positions
    WHERE brand IS NOT NULL AND created_at IS NOT NULL AND position >= 1
    GROUP BY ALL
)
SELECT
    w.*, w.visibility / sum(w.visibility) OVER (PARTITION BY w.week) AS visibility_share,
    w.visibility / prior.visibility AS week_ratio
FROM weeks w LEFT JOIN weeks prior ON prior.brand = w.brand AND prior.week = w.week - 7
