-- uses: counted_pages
SELECT
    created_at, city, query, max(status) FILTER (page = 1) AS status_1, max(status) FILTER (page = 2) AS status_2,
    CASE
        WHEN status_1 = 200 AND status_2 = 200 THEN 'complete' WHEN status_1 = 200 THEN 'cut_short'
        WHEN status_2 = 200 THEN 'ranks_shifted' ELSE 'lost'
    END AS state,
    max(fetched_at) AS last_fetched_at
FROM counted_pages
GROUP BY created_at, city, query
