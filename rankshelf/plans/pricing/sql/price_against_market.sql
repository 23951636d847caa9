-- uses: ranked_cards
WITH priced AS (SELECT * FROM ranked_cards WHERE price >= 0),
    own AS (SELECT * FROM priced SEMI JOIN watch_brands USING (brand)),
    rival AS (SELECT * FROM priced ANTI JOIN watch_brands USING (brand))
SELECT
    created_at, city, query, own.position, own.brand, own.name, own.price,
    count(rival.price)::INT AS rivals, (count(*) FILTER (rival.price < own.price))::INT AS cheaper_rivals,
    median(rival.price) AS market_median, own.price / nullif(median(rival.price), 0) AS price_index
FROM own LEFT JOIN rival USING (created_at, city, query)
GROUP BY 1, 2, 3, 4, 5, 6, 7
