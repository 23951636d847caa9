-- uses: ingest_landed_runs
WITH counts AS (
    SELECT created_at, 1 AS stored, 0 AS added FROM positions
    UNION ALL SELECT created_at, 0, 1 FROM ingest_landed_runs
    UNION ALL SELECT created_at, 0, 0 FROM search_responses
)
SELECT
    created_at, sum(stored)::BIGINT AS rows_before, sum(added)::BIGINT AS rows_appended,
    sum(stored + added)::BIGINT AS rows_after
FROM counts
GROUP BY created_at
