-- uses: filtered_positions
SELECT round(avg(price))::INT AS avg_price FROM filtered_positions WHERE brand = 'Tavrelio'
