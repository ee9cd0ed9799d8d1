-- needs: pair_fits
WITH prices AS (
    SELECT market_id, list(avg_yes_price ORDER BY window_ts DESC) AS price,
           to_timestamp(min(window_ts)) AS range_start, to_timestamp(max(window_ts)) AS range_end
    FROM price_windows GROUP BY market_id
), pressures AS (
    SELECT location_id, list(avg_pressure ORDER BY window_ts DESC) AS pressure
    FROM weather_windows WHERE avg_pressure IS NOT NULL GROUP BY location_id
)
SELECT market_id, location_id, price[1] AS latest_price, price[1] - price[2] AS price_delta,
       pressure[1] AS latest_pressure, pressure[1] - pressure[2] AS pressure_delta, correlation, range_start, range_end
FROM (FROM prices, pressures) LEFT JOIN pair_fits USING (market_id, location_id)
