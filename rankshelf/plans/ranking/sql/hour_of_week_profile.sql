WITH timed AS (
    SELECT *, isodow(created_at)::INT AS weekday, hour(created_at)::INT AS hour_of_day FROM positions
), hours AS (
    SELECT weekday, hour_of_day, count(DISTINCT created_at) AS runs FROM timed GROUP BY ALL
)
SELECT
    brand, weekday, hour_of_day, count(*) AS impressions, runs, count(*) / runs AS impressions_per_run,
    avg(position) AS avg_position
FROM timed JOIN hours USING (weekday, hour_of_day)
WHERE brand IS NOT NULL
GROUP BY brand, weekday, hour_of_day, runs
