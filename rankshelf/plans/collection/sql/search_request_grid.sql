-- uses: resolve_city_params
WITH searches AS (
    SELECT created_at, city, xinfo, unnest((SELECT list(DISTINCT query) FROM watch_queries)) AS query
    FROM resolve_city_params
    WHERE outcome = 'resolved'
), pages AS (
    SELECT *, unnest([1, 2]) AS page FROM searches
)
SELECT
    created_at, city, query, page,
    regexp_replace(
        'https://search.invalid/v1?ab_testing=false&ab_vector_qi_from=vec_search_new_model&inheritFilters=false&lang=ru'
        || '&page=' || page || '&query=' || query
        || '&resultset=catalog&sort=popular&suppressSpellcheck=false&uclusters=0&' || xinfo,
        '[ \n]', '', 'g'
    ) AS url
FROM pages
