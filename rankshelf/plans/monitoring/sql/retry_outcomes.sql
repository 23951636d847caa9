WITH requests AS (
    SELECT
        first(status ORDER BY response_id) AS first_status, last(status ORDER BY response_id) AS last_status,
        count(DISTINCT response_id) AS attempts, (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 1e6 AS wait_s
    FROM search_responses
    GROUP BY created_at, city, query, page
)
SELECT
    first_status, count(*) AS requests, count(*) FILTER (attempts > 1) AS retried,
    sum(attempts - 1)::BIGINT AS extra_attempts,
    count(*) FILTER (attempts > 1 AND last_status = 200) / nullif(retried, 0) AS recovery_rate,
    avg(wait_s) FILTER (attempts > 1) AS avg_wait_s
FROM requests
GROUP BY first_status
