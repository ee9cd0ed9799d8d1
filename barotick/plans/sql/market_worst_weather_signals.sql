-- needs: price_windows, usable_readings
WITH worst AS (
    SELECT window_ts, count(DISTINCT location_id) AS places,
           min(pressure_sea_level) AS min_pressure,
           first(location_id ORDER BY pressure_sea_level, location_id) FILTER (pressure_sea_level IS NOT NULL)
               AS min_pressure_location,
           max(wind_speed) AS max_wind_speed,
           first(location_id ORDER BY wind_speed DESC, location_id) FILTER (wind_speed IS NOT NULL)
               AS max_wind_location
    FROM usable_readings
    GROUP BY window_ts
)
SELECT market_id, window_ts, avg_yes_price, coalesce(places, 0) AS location_count,
       min_pressure, min_pressure_location, max_wind_speed, max_wind_location
FROM price_windows LEFT JOIN worst USING (window_ts)
