-- uses: counted_pages, page_cards
WITH defects AS (
    SELECT
        created_at, city, query, page,
        bool_or(json_type(card, '$.brand') IS NULL) AS no_brand,
        bool_or(brand IN (SELECT brand FROM watch_brands) AND json_type(card, '$.name') IS NULL) AS no_name,
        bool_or(brand IN (SELECT brand FROM watch_brands) AND price IS NULL) AS no_price
    FROM page_cards
    GROUP BY created_at, city, query, page
), classified AS (
    SELECT
        created_at, city, query, page, response_id,
        CASE
            WHEN status IS NULL THEN 'transport_error'
            WHEN status <> 200 THEN NULL
            WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'invalid_body'
            WHEN json_type(doc, '$.products') <> 'ARRAY' THEN 'invalid_body'
            WHEN no_brand THEN 'missing_brand'
            WHEN no_name THEN 'missing_name'
            WHEN no_price THEN 'missing_price'
        END AS reason
    FROM counted_pages LEFT JOIN defects USING (created_at, city, query, page)
)
SELECT * FROM classified WHERE reason IS NOT NULL
