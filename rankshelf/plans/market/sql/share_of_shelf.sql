-- uses: ranked_cards
SELECT
    query, brand, count(*) AS cards, count(*) FILTER (position <= 10) AS top_ten,
    count(*) / sum(count(*)) OVER (PARTITION BY query) AS share,
    rank() OVER (PARTITION BY query ORDER BY count(*) DESC)::INT AS place,
    coalesce(brand IN (SELECT brand FROM watch_brands), false) AS tracked
FROM ranked_cards
GROUP BY query, brand
