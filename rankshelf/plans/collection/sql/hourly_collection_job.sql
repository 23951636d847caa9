-- A search's two pages are always requested together, so the cards keep the ranks of `ranked_cards`.
-- uses: page_faults, ranked_cards, search_request_grid
SELECT name, brand, position, price, created_at, query, city
FROM ranked_cards SEMI JOIN search_request_grid USING (created_at, city, query, page)
WHERE brand IN (SELECT brand FROM watch_brands)
    AND created_at NOT IN (
        SELECT created_at FROM page_faults SEMI JOIN search_request_grid USING (created_at, city, query, page)
    )
