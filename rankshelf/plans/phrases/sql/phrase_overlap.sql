-- uses: ranked_cards
WITH shown AS (
    SELECT query, brand, name, count(*) OVER (PARTITION BY query) AS size
    FROM ranked_cards
    WHERE brand IS NOT NULL AND name IS NOT NULL
    GROUP BY query, brand, name
)
SELECT
    a.query AS query_a, b.query AS query_b, count(*) AS shared, a.size AS size_a, b.size AS size_b,
    count(*) / (a.size + b.size - count(*)) AS overlap
FROM shown a JOIN shown b USING (brand, name)
WHERE a.query < b.query
GROUP BY a.query, b.query, a.size, b.size
HAVING count(*) >= 5
