-- uses: best_positions
WITH runs AS (
    SELECT created_at, lag(created_at) OVER (ORDER BY created_at) AS run_before
    FROM (SELECT DISTINCT created_at FROM positions WHERE created_at IS NOT NULL)
), marked AS (
    SELECT *, coalesce(lag(created_at) OVER placement <> run_before, true) AS opens
    FROM best_positions JOIN runs USING (created_at)
    WINDOW placement AS (PARTITION BY brand, name, query, city ORDER BY created_at)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY brand, name, query, city ORDER BY created_at) AS spell FROM marked
)
SELECT
    brand, name, query, city, min(created_at) AS first_run, max(created_at) AS last_run, count(*) AS runs,
    min(position) AS best_position, max(created_at) = (SELECT max(created_at) FROM positions) AS ongoing
FROM numbered
GROUP BY brand, name, query, city, spell
