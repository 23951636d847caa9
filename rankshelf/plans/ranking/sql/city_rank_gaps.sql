WITH means AS (
    SELECT brand, name, query, city, avg(position) AS mean
    FROM positions
    WHERE COLUMNS(* EXCLUDE (price, created_at)) IS NOT NULL
    GROUP BY ALL
)
SELECT
    brand, name, query, count(*)::INT AS cities,
    first(city ORDER BY mean, city) AS best_city, min(mean) AS best_avg,
    first(city ORDER BY mean DESC, city) AS worst_city, max(mean) AS worst_avg
FROM means
GROUP BY ALL
HAVING count(*) > 1
