-- uses: filtered_positions
WITH running AS (
    SELECT
        brand || ' ' || name AS product, query,
        avg(position) OVER (PARTITION BY product, query ORDER BY created_at::DATE) AS running_avg
    FROM filtered_positions
)
SELECT product, query, round(round(avg(running_avg), 9))::INT AS avg_position FROM running GROUP BY ALL
