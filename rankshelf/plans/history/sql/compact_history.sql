SELECT *, count(*) OVER slot AS copies
FROM positions
WHERE created_at IS NOT NULL AND city IS NOT NULL AND query IS NOT NULL AND position IS NOT NULL
WINDOW slot AS (PARTITION BY created_at, city, query, position)
QUALIFY row_number() OVER (
    slot ORDER BY (brand IS NULL)::INT + (name IS NULL)::INT + (price IS NULL)::INT,
        brand NULLS LAST, name NULLS LAST, price NULLS LAST
) = 1
