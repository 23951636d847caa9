-- uses: hourly_impressions, hourly_avg_price
SELECT * FROM hourly_impressions JOIN hourly_avg_price USING (hour)
