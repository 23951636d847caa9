-- Every element of every counted page's products array, raw and decoded.
-- uses: counted_pages
WITH lists AS (
    SELECT created_at, city, query, page, json_extract(doc, '$.products[*]') AS cards
    FROM counted_pages
    WHERE json_type(doc, '$.products') = 'ARRAY'
), cards AS (
    SELECT created_at, city, query, page, unnest(cards) AS card, unnest(range(len(cards))) AS idx FROM lists
)
SELECT
    created_at, city, query,
    row_number() OVER (PARTITION BY created_at, city, query ORDER BY page, idx)::INT AS position,
    page,
    CASE
        WHEN json_type(card, '$.id') <> 'VARCHAR' AND TRY_CAST(card ->> '$.id' AS DOUBLE) % 1 = 0
            THEN TRY_CAST(card ->> '$.id' AS BIGINT)
    END AS card_id,
    CASE WHEN json_type(card, '$.brand') = 'VARCHAR' THEN card ->> '$.brand' END AS brand,
    CASE WHEN json_type(card, '$.name') = 'VARCHAR' THEN card ->> '$.name' END AS name,
    CASE
        WHEN coalesce(json_type(card, '$.sizes'), 'NULL') = 'NULL' THEN -1
        WHEN json_type(card, '$.sizes') = 'ARRAY' AND json_array_length(card, '$.sizes') = 0 THEN -1
        WHEN json_type(card, '$.sizes[0].price.basic') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(round(TRY_CAST(card ->> '$.sizes[0].price.basic' AS DOUBLE) / 1000) AS INT)
    END AS price,
    card
FROM cards
