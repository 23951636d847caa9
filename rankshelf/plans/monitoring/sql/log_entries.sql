-- Each distinct log line, with its time, level and message if it is an entry.
WITH split AS (
    SELECT DISTINCT
        worker_id, file_name, line_no,
        regexp_extract(
            line,
            '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) (INFO|WARNING|ERROR) \[[A-Za-z]+\]: (.*)$',
            ['time', 'level', 'message']
        ) AS part
    FROM run_logs
)
SELECT
    worker_id, file_name, line_no,
    try_strptime(part.time, '%Y-%m-%d %H:%M:%S,%g')::TIMESTAMP AS logged_at,
    CASE WHEN logged_at IS NOT NULL THEN part.level END AS level,
    CASE WHEN logged_at IS NOT NULL THEN part.message END AS message
FROM split
