SELECT date_trunc('hour', created_at) AS hour, count(*) AS impressions FROM positions GROUP BY 1 ORDER BY 1 NULLS LAST
