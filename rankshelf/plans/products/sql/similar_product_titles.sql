WITH words AS (
    SELECT DISTINCT brand, name, unnest(regexp_split_to_array(lower(name), '[ \t\n]')) AS word
    FROM (SELECT DISTINCT brand, name FROM positions)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY brand, name) AS size FROM words WHERE word <> ''
)
SELECT brand, a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b USING (brand, word)
WHERE a.name < b.name
GROUP BY brand, a.name, b.name, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
