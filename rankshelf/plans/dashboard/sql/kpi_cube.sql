SELECT
    day, city, brand, count(*) AS impressions, count(DISTINCT query) AS n_queries,
    round(avg(position))::INT AS avg_position, round(avg(price))::INT AS avg_price
FROM (SELECT *, created_at::DATE AS day FROM positions)
WHERE day IS NOT NULL AND city IS NOT NULL AND brand IS NOT NULL
GROUP BY CUBE (day, city, brand)
HAVING count(*) > 0
