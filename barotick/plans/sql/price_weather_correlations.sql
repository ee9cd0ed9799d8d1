-- needs: price_windows, weather_windows
WITH levels AS (
    SELECT window_ts, location_id, unnest(['pressure', 'wind_speed', 'humidity', 'temperature']) AS measure,
           unnest([avg_pressure, avg_wind_speed, avg_humidity, avg_temperature]) AS level
    FROM weather_windows
)
SELECT market_id, location_id, measure, count(*) AS pair_count,
       CASE WHEN least(max(avg_yes_price) - min(avg_yes_price), max(level) - min(level)) >= 1e-9
            THEN corr(avg_yes_price, level) END AS correlation
FROM price_windows JOIN levels USING (window_ts)
WHERE level IS NOT NULL
GROUP BY market_id, location_id, measure
