SELECT
    count(*) AS n_rows, count(DISTINCT created_at) AS n_runs, count(DISTINCT city) AS n_cities,
    count(DISTINCT query) AS n_queries, count(DISTINCT brand) AS n_brands,
    count(DISTINCT (brand, name)) FILTER (brand IS NOT NULL AND name IS NOT NULL) AS n_products,
    min(created_at) AS first_run, max(created_at) AS last_run
FROM positions
