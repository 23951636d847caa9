-- uses: replayed_responses
SELECT
    created_at, city, query, page, status, error, strlen(body) AS body_bytes,
    coalesce(CASE WHEN status = 200 AND json_valid(body) THEN json_array_length(body, '$.products') END, 0)::INT
        AS n_cards
FROM replayed_responses
