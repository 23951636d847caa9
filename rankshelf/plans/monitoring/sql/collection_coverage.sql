-- uses: search_request_grid
WITH landed AS (
    SELECT created_at, city, query, page, response_id, status
    FROM search_responses
    QUALIFY row_number() OVER (PARTITION BY created_at, city, query, page ORDER BY response_id DESC) = 1
)
SELECT
    created_at, city, count(url) AS planned, count(url) FILTER (status = 200) AS ok,
    count(url) FILTER (response_id IS NOT NULL AND status IS DISTINCT FROM 200) AS failed,
    count(url) FILTER (response_id IS NULL) AS missing, count(*) FILTER (url IS NULL) AS unplanned,
    ok / nullif(planned, 0) AS coverage
FROM search_request_grid FULL JOIN landed USING (created_at, city, query, page)
GROUP BY created_at, city
