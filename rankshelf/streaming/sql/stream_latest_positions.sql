SELECT brand, name, query, city, min(created_at) OVER placement AS first_seen, created_at AS last_seen, position, price
FROM positions
WHERE COLUMNS(* EXCLUDE (price)) IS NOT NULL
WINDOW placement AS (PARTITION BY brand, name, query, city)
QUALIFY row_number() OVER (placement ORDER BY created_at DESC, position, price NULLS LAST) = 1
