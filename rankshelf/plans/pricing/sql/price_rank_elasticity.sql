WITH centred AS (
    SELECT
        brand, (name, query, city) AS placement, min(price) OVER own < max(price) OVER own AS repriced,
        ln(price) - avg(ln(price)) OVER own AS x, ln(position) - avg(ln(position)) OVER own AS y
    FROM positions
    WHERE COLUMNS(* EXCLUDE (created_at)) IS NOT NULL AND position >= 1 AND price >= 1
    WINDOW own AS (PARTITION BY brand, name, query, city)
)
SELECT
    brand, count(*) AS n_rows, count(DISTINCT placement) AS placements,
    CASE WHEN NOT bool_or(repriced) THEN NULL WHEN abs(regr_slope(y, x)) < 1e-9 THEN 0 ELSE regr_slope(y, x) END
        AS elasticity
FROM centred
GROUP BY brand
