-- needs: pair_fits
SELECT market_id, location_id, pair_count, slope, mean_price - slope * mean_pressure AS intercept,
       correlation * correlation AS r_squared, min_pressure, max_pressure
FROM pair_fits
WHERE pressure_varies
