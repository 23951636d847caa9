-- uses: filtered_positions
SELECT strftime(created_at, '%d-%m-%Y') AS day, count(*) AS impressions, avg(price) AS avg_price
FROM filtered_positions
GROUP BY 1
ORDER BY 1
