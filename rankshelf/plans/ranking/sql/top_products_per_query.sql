-- uses: best_positions
WITH records AS (
    SELECT
        query, city, brand, name, count(*) FILTER (position <= 10) AS top_ten, count(*) AS searches,
        min(position) AS best_position
    FROM best_positions
    GROUP BY ALL
)
SELECT
    query, city,
    row_number() OVER (PARTITION BY query, city ORDER BY top_ten DESC, searches DESC, best_position, brand, name)::INT
        AS place,
    brand, name, top_ten, searches, best_position
FROM records
QUALIFY place <= 3
