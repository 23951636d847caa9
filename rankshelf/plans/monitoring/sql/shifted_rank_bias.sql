-- uses: counted_pages, ingest_landed_runs
WITH marked AS (
    SELECT brand, position, status IS DISTINCT FROM 200 AS shifted
    FROM ingest_landed_runs LEFT JOIN (FROM counted_pages WHERE page = 1) USING (created_at, city, query)
)
SELECT
    brand, count(*) AS cards, count(*) FILTER (shifted) AS shifted_cards,
    count(*) FILTER (shifted AND position <= 10) AS false_top_ten, avg(position) AS avg_position,
    avg(CASE WHEN shifted THEN position + 100 ELSE position END) AS avg_corrected_position
FROM marked
GROUP BY brand
