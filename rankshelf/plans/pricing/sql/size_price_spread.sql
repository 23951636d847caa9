-- uses: page_cards
WITH sizes AS (
    SELECT
        created_at, city, query, position, brand,
        unnest(json_extract(card, '$.sizes[*]')) AS size,
        unnest(range(json_array_length(card, '$.sizes')::BIGINT)) AS idx
    FROM page_cards
    WHERE brand IS NOT NULL
), prices AS (
    SELECT *, TRY_CAST(size ->> '$.price.basic' AS DOUBLE) AS basic
    FROM sizes
    WHERE json_type(size, '$.price.basic') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), ranges AS (
    SELECT brand, max(basic) FILTER (idx = 0) AS head, min(basic) AS low, max(basic) AS high
    FROM prices
    WHERE basic > 0
    GROUP BY created_at, city, query, position, brand
)
SELECT
    brand, count(*) AS cards, count(*) FILTER (low <> high) AS varied,
    count(*) FILTER (low < head) AS first_not_cheapest, avg(high / low) AS avg_spread
FROM ranges
WHERE head IS NOT NULL
GROUP BY brand
