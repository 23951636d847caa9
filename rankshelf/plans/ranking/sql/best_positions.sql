-- Each placement's lowest position in each run.
SELECT brand, name, query, city, created_at, min(position) AS position
FROM positions
WHERE COLUMNS(* EXCLUDE (price)) IS NOT NULL
GROUP BY ALL
