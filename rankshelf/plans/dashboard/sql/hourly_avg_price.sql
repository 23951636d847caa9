SELECT date_trunc('hour', created_at) AS hour, round(avg(price))::INT AS avg_price
FROM positions
GROUP BY 1
ORDER BY 1 NULLS LAST
