-- Moments of price and pressure per market and location, over their shared windows.
-- needs: price_pressure_pairs
SELECT market_id, location_id, count(*) AS pair_count,
       min(avg_pressure) AS min_pressure, max(avg_pressure) AS max_pressure,
       avg(avg_pressure) AS mean_pressure, avg(avg_yes_price) AS mean_price,
       max_pressure - min_pressure >= 1e-9 AS pressure_varies,
       max(avg_yes_price) - min(avg_yes_price) >= 1e-9 AS price_varies,
       if(price_varies, regr_slope(avg_yes_price, avg_pressure), 0) AS slope,
       if(price_varies AND pressure_varies, corr(avg_yes_price, avg_pressure), NULL) AS correlation
FROM price_pressure_pairs
GROUP BY market_id, location_id
