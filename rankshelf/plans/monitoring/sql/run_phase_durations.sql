-- uses: log_entries
WITH firsts AS (
    SELECT worker_id, file_name, regexp_replace(message, '\d+', '0') AS shape, arg_min(logged_at, line_no) AS logged_at
    FROM log_entries
    GROUP BY ALL
), phases (phase, opens, closes) AS (
    VALUES ('geo', 'resolving cities', 'cities resolved'),
        ('fetch', 'fetching pages', 'collected 0 rows'),
        ('insert', 'collected 0 rows', 'inserted 0 rows')
), durations AS (
    SELECT phase, hour(a.logged_at)::INT AS hour_of_day, (epoch_ms(b.logged_at) - epoch_ms(a.logged_at)) / 1e3 AS s
    FROM phases
    JOIN firsts a ON a.shape = opens
    JOIN firsts b ON b.shape = closes AND b.worker_id = a.worker_id AND b.file_name = a.file_name
)
SELECT
    phase, hour_of_day, count(*) AS n, quantile_cont(s, 0.5) AS median_s, quantile_cont(s, 0.95) AS p95_s,
    max(s) AS max_s, count(*) FILTER (s > 60) AS stalled
FROM durations
GROUP BY ALL
