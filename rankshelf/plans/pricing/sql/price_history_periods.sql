WITH runs AS (
    SELECT
        brand, name, city, created_at, min(price) AS price,
        lag(min(price)) OVER (PARTITION BY brand, name, city ORDER BY created_at) AS price_before
    FROM positions
    WHERE COLUMNS(* EXCLUDE (query, position)) IS NOT NULL AND price >= 0
    GROUP BY brand, name, city, created_at
), numbered AS (
    SELECT
        *, sum((price IS DISTINCT FROM price_before)::INT) OVER (PARTITION BY brand, name, city ORDER BY created_at)
            AS period
    FROM runs
)
SELECT
    brand, name, city, min(created_at) AS valid_from, lead(min(created_at)) OVER periods AS valid_to,
    price, lag(price) OVER periods AS previous_price, count(*) AS runs
FROM numbered
GROUP BY brand, name, city, period, price
WINDOW periods AS (PARTITION BY brand, name, city ORDER BY period)
