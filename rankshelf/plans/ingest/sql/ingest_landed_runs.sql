-- uses: page_faults, ranked_cards
SELECT name, brand, position, price, created_at, query, city
FROM ranked_cards ANTI JOIN page_faults USING (created_at)
WHERE brand IN (SELECT brand FROM watch_brands)
