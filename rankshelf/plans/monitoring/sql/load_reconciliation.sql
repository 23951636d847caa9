-- uses: run_log_audit
WITH logged AS (
    SELECT
        try_strptime(file_name, '%Y-%m-%d_%H-%M.txt') AS run_minute,
        count(*) AS workers, count(*) FILTER (outcome <> 'ok') AS workers_not_ok,
        sum(coalesce(rows_collected, 0))::BIGINT AS collected, sum(rows_inserted)::BIGINT AS inserted
    FROM run_log_audit
    WHERE regexp_full_match(file_name, '\d{4}-\d\d-\d\d_\d\d-\d\d\.txt')
    GROUP BY 1
), counted AS (
    SELECT *, (SELECT count(*) FROM positions WHERE date_trunc('minute', created_at) = run_minute) AS stored
    FROM logged
    WHERE run_minute IS NOT NULL
)
SELECT
    *,
    CASE
        WHEN stored < collected THEN 'short' WHEN stored > collected THEN 'surplus'
        WHEN inserted = stored THEN 'match' ELSE 'misreported'
    END AS verdict
FROM counted
