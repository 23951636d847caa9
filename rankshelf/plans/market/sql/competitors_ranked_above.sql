-- uses: ranked_cards
WITH best AS (
    SELECT created_at, city, query, brand, min(position) AS position FROM ranked_cards WHERE brand <> '' GROUP BY ALL
), own AS (
    SELECT *, count(*) OVER (PARTITION BY brand) AS searches FROM best SEMI JOIN watch_brands USING (brand)
), other AS (
    SELECT * FROM best ANTI JOIN watch_brands USING (brand)
)
SELECT
    own.brand, row_number() OVER (PARTITION BY own.brand ORDER BY count(*) DESC, other.brand)::INT AS place,
    other.brand AS rival, count(*) AS times_above, searches
FROM own JOIN other USING (created_at, city, query)
WHERE other.position < own.position
GROUP BY own.brand, other.brand, searches
QUALIFY place <= 5
