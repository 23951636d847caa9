-- uses: page_cards
SELECT * EXCLUDE (card) FROM page_cards
