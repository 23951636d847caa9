-- uses: best_positions
SELECT *, lag(created_at) OVER runs AS previous_run, lag(position) OVER runs AS previous_position
FROM best_positions
WINDOW runs AS (PARTITION BY brand, name, query, city ORDER BY created_at)
QUALIFY position > 10 AND previous_position <= 10
