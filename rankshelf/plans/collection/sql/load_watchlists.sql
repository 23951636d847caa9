WITH entries AS (
    SELECT 'cities' AS list_name, city AS entry FROM watch_cities
    UNION ALL SELECT 'queries', query FROM watch_queries
    UNION ALL SELECT 'brands', brand FROM watch_brands
)
SELECT
    list_name, entry, count(*) AS times_listed,
    count(*) OVER (PARTITION BY list_name, replace(lower(entry), ' ', '')) - 1 AS lookalikes
FROM entries
GROUP BY list_name, entry
