-- uses: filtered_positions
SELECT brand, count(*) AS impressions, count(*) / (SELECT count(*) FROM filtered_positions) AS share
FROM filtered_positions
GROUP BY brand
