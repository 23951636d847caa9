-- uses: page_faults, ranked_cards
WITH lost AS (
    SELECT created_at, count(*) AS cards
    FROM ranked_cards ANTI JOIN page_faults USING (created_at, city, query, page)
    WHERE brand IN (SELECT brand FROM watch_brands)
    GROUP BY created_at
)
SELECT
    created_at, reason, response_id, city, query, page,
    count(*) OVER (PARTITION BY created_at) AS faulty_pages,
    coalesce(cards, 0) AS impressions_lost
FROM page_faults LEFT JOIN lost USING (created_at)
QUALIFY row_number() OVER (PARTITION BY created_at ORDER BY response_id) = 1
