SELECT
    created_at::DATE AS day, brand, count(*) FILTER (price >= 0) AS priced, count(*) FILTER (price < 0) AS unpriced,
    avg(price) FILTER (price >= 0) AS avg_known_price, min(price) FILTER (price >= 0) AS min_price,
    max(price) FILTER (price >= 0) AS max_price, avg(price) AS avg_dashboard_price
FROM positions
WHERE created_at IS NOT NULL AND brand IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
ORDER BY day, brand
