-- uses: best_positions
WITH days AS (
    SELECT brand, name, query, city, created_at::DATE AS day, min(position) AS best FROM best_positions GROUP BY ALL
)
SELECT
    brand, today.day,
    row_number() OVER (
        PARTITION BY brand, today.day ORDER BY abs(prior.best - today.best) DESC, name, query, city
    )::INT AS place,
    name, query, city, prior.best AS previous_position, today.best AS best_position, prior.best - today.best AS gain
FROM days today JOIN days prior USING (brand, name, query, city)
WHERE prior.day = today.day - 1 AND prior.best <> today.best
QUALIFY place <= 10
