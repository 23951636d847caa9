WITH best AS (
    SELECT created_at, city, query, brand, min(position) AS position
    FROM positions WHERE position IS NOT NULL GROUP BY ALL
)
SELECT
    a.brand AS brand_a, b.brand AS brand_b, count(*) AS meetings,
    count(*) FILTER (a.position < b.position) AS a_ahead, count(*) FILTER (a.position > b.position) AS b_ahead,
    count(*) FILTER (a.position = b.position) AS ties, avg(b.position - a.position) AS avg_lead
FROM best a JOIN best b USING (created_at, city, query)
WHERE a.brand < b.brand
GROUP BY ALL
