-- uses: ranked_cards
WITH products AS (
    SELECT created_at, city, query, brand, name, min(position) AS position
    FROM ranked_cards
    WHERE brand IS NOT NULL AND name IS NOT NULL
    GROUP BY ALL
), searches AS (
    SELECT
        created_at, city, query, count(*) AS size, lag(created_at) OVER runs AS previous_run,
        lag(count(*)) OVER runs AS previous_size
    FROM products
    GROUP BY created_at, city, query
    WINDOW runs AS (PARTITION BY city, query ORDER BY created_at)
), earlier AS (
    SELECT created_at AS previous_run, city, query, brand, name, position AS was FROM products
)
SELECT
    created_at, city, query, previous_run, count(was)::INT AS stayed, (size - count(was))::INT AS entered,
    (previous_size - count(was))::INT AS dropped, avg(abs(position - was)) AS avg_shift
FROM searches
JOIN products USING (created_at, city, query)
LEFT JOIN earlier USING (previous_run, city, query, brand, name)
WHERE previous_run IS NOT NULL
GROUP BY created_at, city, query, previous_run, size, previous_size
