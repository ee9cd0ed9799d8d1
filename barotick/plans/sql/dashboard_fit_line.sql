-- needs: pair_fits
SELECT market_id, i::INTEGER AS point_index, min_pressure + i * (max_pressure - min_pressure) / 99 AS pressure,
       mean_price + slope * (pressure - mean_pressure) AS fitted_price
FROM pair_fits, range(100) points (i)
WHERE location_id = 'port_avelin' AND pressure_varies
