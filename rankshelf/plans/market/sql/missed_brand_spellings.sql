-- uses: ranked_cards
WITH unwatched AS (
    SELECT brand AS spelling, count(*) AS cards, count(DISTINCT query) AS n_queries, min(position) AS best_position
    FROM ranked_cards ANTI JOIN watch_brands USING (brand)
    GROUP BY brand
)
SELECT spelling, min(brand) AS watched_brand, cards, n_queries, best_position
FROM unwatched JOIN watch_brands ON replace(lower(brand), ' ', '') = replace(lower(spelling), ' ', '')
GROUP BY ALL
