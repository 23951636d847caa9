-- uses: counted_pages, ingest_landed_runs, rejected_runs
WITH runs AS (
    SELECT created_at, timezone('Europe/Moscow', timezone('UTC', max(fetched_at))) AS ended
    FROM search_responses
    GROUP BY created_at
), counted AS (
    SELECT
        created_at, ended,
        (SELECT count(*) FROM counted_pages p WHERE p.created_at = r.created_at) AS pages,
        (SELECT count(*) FROM counted_pages p WHERE p.created_at = r.created_at AND status <> 200) AS pages_failed,
        (SELECT count(*) FROM ingest_landed_runs i WHERE i.created_at = r.created_at) AS n
    FROM runs r
)
SELECT
    created_at, pages, pages_failed, n AS rows_collected, n AS rows_inserted,
    (epoch_us(ended) - epoch_us(created_at)) / 1e6 AS duration_s,
    CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN n = 0 THEN 'empty' ELSE 'loaded' END AS outcome,
    reason AS error
FROM counted LEFT JOIN rejected_runs USING (created_at)
