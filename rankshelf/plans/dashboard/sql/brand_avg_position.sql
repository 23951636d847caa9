-- uses: filtered_positions
SELECT round(avg(position))::INT AS avg_position FROM filtered_positions WHERE brand = 'Tavrelio'
