-- uses: product_query_position
SELECT product, count(*)::INT AS n_queries, list({'query': query, 'avg_position': avg_position} ORDER BY query) AS cells
FROM product_query_position
WHERE query IS NOT NULL
GROUP BY product
