WITH periods AS (
    SELECT city, status, time_bucket(INTERVAL 10 MINUTE, fetched_at) - to_minutes(unnest([0, 10, 20])) AS period_start
    FROM (SELECT DISTINCT response_id, city, status, fetched_at FROM search_responses)
)
SELECT
    city, period_start, count(*) AS attempts, count(*) FILTER (status IS DISTINCT FROM 200) AS failed,
    count(*) FILTER (status = 429) AS throttled, failed / attempts AS failure_rate
FROM periods
GROUP BY city, period_start
