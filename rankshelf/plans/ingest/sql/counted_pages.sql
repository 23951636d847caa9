-- The latest attempt at each of a search's two pages, with its body as JSON where it is readable.
SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS doc
FROM search_responses
WHERE page IN (1, 2)
QUALIFY row_number() OVER (PARTITION BY created_at, city, query, page ORDER BY response_id DESC) = 1
