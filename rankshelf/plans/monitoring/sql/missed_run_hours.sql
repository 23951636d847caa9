WITH covered AS (
    SELECT DISTINCT city, date_trunc('hour', created_at) AS hour
    FROM positions WHERE city IS NOT NULL AND created_at IS NOT NULL
), expected AS (
    SELECT city, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM covered GROUP BY city
), missed AS (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY city ORDER BY hour)) AS stretch
    FROM expected ANTI JOIN covered USING (city, hour)
)
SELECT city, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS hours FROM missed GROUP BY city, stretch
