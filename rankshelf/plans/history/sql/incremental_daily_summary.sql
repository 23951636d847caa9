SELECT
    created_at::DATE AS day, city, brand, query, count(*) AS impressions,
    count(position) AS position_count, coalesce(sum(position), 0)::BIGINT AS position_sum,
    count(price) AS price_count, coalesce(sum(price), 0)::BIGINT AS price_sum
FROM positions
WHERE created_at IS NOT NULL
GROUP BY ALL
