WITH counts AS (
    SELECT brand, date_trunc('hour', created_at) AS hour, count(*) AS n
    FROM positions
    WHERE brand IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT brand, unnest((SELECT list(DISTINCT hour) FROM counts)) AS hour FROM (SELECT DISTINCT brand FROM counts)
), compared AS (
    SELECT
        brand, hour, coalesce(n, 0) AS impressions, median(coalesce(n, 0)) OVER prior AS baseline,
        count(*) OVER prior AS known
    FROM calendar LEFT JOIN counts USING (brand, hour)
    WINDOW prior AS (PARTITION BY brand ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT brand, hour, impressions, baseline, CASE WHEN impressions < baseline THEN 'drop' ELSE 'spike' END AS kind
FROM compared
WHERE known = 24 AND baseline >= 5 AND (impressions < baseline / 2 OR impressions > baseline * 2)
