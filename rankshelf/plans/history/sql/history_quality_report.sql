WITH variants AS (
    SELECT DISTINCT created_at::DATE AS day, * FROM positions
), conflicts AS (
    SELECT day FROM variants
    WHERE created_at IS NOT NULL AND city IS NOT NULL AND query IS NOT NULL AND position IS NOT NULL
    GROUP BY day, created_at, city, query, position
    HAVING count(*) > 1
), days AS (
    SELECT
        created_at::DATE AS day,
        count(*) AS n_rows,
        count(*) FILTER (
            name IS NULL OR brand IS NULL OR position IS NULL OR price IS NULL
            OR created_at IS NULL OR query IS NULL OR city IS NULL
        ) AS with_null,
        count(*) FILTER (price = -1) AS no_price,
        count(*) FILTER (position < 1 OR position > 200 OR price < -1) AS out_of_range,
        count(*) FILTER (brand IS NOT NULL AND brand NOT IN (SELECT brand FROM watch_brands)) AS unwatched_brand
    FROM positions
    GROUP BY 1
)
SELECT
    day, n_rows, with_null,
    n_rows - (SELECT count(*) FROM variants v WHERE v.day IS NOT DISTINCT FROM d.day) AS repeats,
    (SELECT count(*) FROM conflicts c WHERE c.day = d.day) AS conflicting_slots,
    no_price, out_of_range, unwatched_brand
FROM days d
