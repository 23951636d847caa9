SELECT
    date_trunc('hour', created_at) AS hour,
    count(*) / (SELECT nullif(count(DISTINCT city) * count(DISTINCT query) * 200, 0) FROM positions) AS presence_share
FROM positions
GROUP BY 1
ORDER BY 1 NULLS LAST
