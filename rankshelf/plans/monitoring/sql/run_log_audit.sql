-- uses: log_entries
SELECT
    worker_id, file_name, min(logged_at) AS started_at,
    (arg_max(split_part(message, ' ', 2), line_no) FILTER (regexp_full_match(message, 'collected \d+ rows')))::BIGINT
        AS rows_collected,
    sum(CASE WHEN regexp_full_match(message, 'inserted \d+ rows')
        THEN split_part(message, ' ', 2)::BIGINT ELSE 0 END)::BIGINT AS rows_inserted,
    count(*) FILTER (regexp_full_match(message, 'page failed: status \d+')) AS pages_failed,
    (arg_max(split_part(message, ' ', 4), line_no)
        FILTER (regexp_full_match(message, 'run finished in \d+(\.\d+)? s')))::DOUBLE AS duration_s,
    arg_min(message, line_no) FILTER (level = 'ERROR') AS error,
    CASE WHEN error IS NOT NULL THEN 'failed' WHEN duration_s IS NULL THEN 'unfinished' ELSE 'ok' END AS outcome,
    count(*) - count(logged_at) AS other_lines
FROM log_entries
GROUP BY worker_id, file_name
