-- uses: hourly_impressions, hourly_presence_share, hourly_avg_price, daily_impressions_price
-- uses: brand_impression_share, brand_avg_position, brand_avg_price, product_query_position
SELECT
    'product_query_position' AS card, product AS label, query, 'avg_position' AS measure, avg_position::DOUBLE AS value
FROM product_query_position
UNION ALL SELECT 'hourly_impressions', strftime(hour, '%Y-%m-%d %H:%M'), NULL, 'impressions', impressions
FROM hourly_impressions
UNION ALL SELECT 'hourly_presence_share', strftime(hour, '%Y-%m-%d %H:%M'), NULL, 'presence_share', presence_share
FROM hourly_presence_share
UNION ALL SELECT 'hourly_avg_price', strftime(hour, '%Y-%m-%d %H:%M'), NULL, 'avg_price', avg_price
FROM hourly_avg_price
UNION ALL SELECT 'daily_impressions_price', day, NULL, 'impressions', impressions FROM daily_impressions_price
UNION ALL SELECT 'daily_impressions_price', day, NULL, 'avg_price', avg_price FROM daily_impressions_price
UNION ALL SELECT 'brand_impression_share', brand, NULL, 'impressions', impressions FROM brand_impression_share
UNION ALL SELECT 'brand_impression_share', brand, NULL, 'share', share FROM brand_impression_share
UNION ALL SELECT 'brand_avg_position', NULL, NULL, 'avg_position', avg_position FROM brand_avg_position
UNION ALL SELECT 'brand_avg_price', NULL, NULL, 'avg_price', avg_price FROM brand_avg_price
