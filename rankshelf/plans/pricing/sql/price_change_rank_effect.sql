-- uses: price_history_periods
SELECT
    brand, name, city, valid_from AS changed_at, previous_price, change.price,
    count(position) FILTER (created_at < valid_from) AS n_before,
    avg(position) FILTER (created_at < valid_from) AS avg_before,
    count(position) FILTER (created_at >= valid_from) AS n_after,
    avg(position) FILTER (created_at >= valid_from) AS avg_after
FROM price_history_periods change JOIN positions USING (brand, name, city)
WHERE previous_price IS NOT NULL AND created_at >= valid_from - INTERVAL 24 HOUR
    AND created_at < valid_from + INTERVAL 24 HOUR
GROUP BY ALL
