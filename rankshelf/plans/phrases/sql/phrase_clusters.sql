-- uses: phrase_overlap
WITH RECURSIVE links (a, b) AS (
    SELECT query_a, query_b FROM phrase_overlap UNION ALL SELECT query_b, query_a FROM phrase_overlap
), reach (query, other) AS (
    SELECT DISTINCT query, query FROM search_responses
    UNION
    SELECT query, b FROM reach JOIN links ON a = other
)
SELECT query, min(other) AS cluster, count(*) AS cluster_size FROM reach GROUP BY query
