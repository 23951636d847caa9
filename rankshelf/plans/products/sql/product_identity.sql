-- uses: ranked_cards
WITH RECURSIVE links AS (
    SELECT DISTINCT brand, name, card_id FROM ranked_cards WHERE card_id IS NOT NULL AND brand <> '' AND name <> ''
), siblings AS (
    SELECT DISTINCT a.card_id, b.card_id AS sibling FROM links a JOIN links b USING (brand, name)
), reach AS (
    SELECT brand, name, card_id FROM links
    UNION
    SELECT brand, name, sibling FROM reach JOIN siblings USING (card_id)
)
SELECT
    reach.brand, reach.name, min(card_id) AS product_id,
    count(DISTINCT (links.brand, links.name)) AS n_titles, count(DISTINCT card_id) AS n_card_ids
FROM reach JOIN links USING (card_id)
GROUP BY ALL
