-- The answer that each planned request gets from the recorded traffic.
-- uses: counted_pages, search_request_grid
SELECT
    response_id, created_at, city, query, page,
    CASE WHEN response_id IS NULL THEN 404 ELSE status END AS status, body, error, fetched_at
FROM search_request_grid LEFT JOIN counted_pages USING (created_at, city, query, page)
