-- uses: page_cards
WITH objects AS (
    SELECT created_at, card FROM page_cards WHERE json_type(card) = 'OBJECT'
), entries AS (
    SELECT created_at, unnest(json_keys(card)) AS card_key, unnest(json_type(card, '$.*')) AS kind FROM objects
)
SELECT
    card_key,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind)
    END AS json_type,
    count(*) AS cards, count(*) / (SELECT count(*) FROM objects) AS share,
    min(created_at) AS first_run, max(created_at) AS last_run
FROM entries
GROUP BY 1, 2
