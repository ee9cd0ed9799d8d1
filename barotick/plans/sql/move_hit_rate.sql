-- needs: price_moves, weather_windows
WITH trends AS (
    SELECT a.window_ts, a.location_id, b.avg_pressure - a.avg_pressure AS trend
    FROM weather_windows a
    JOIN weather_windows b ON b.location_id = a.location_id AND b.window_ts = a.window_ts + 10800
)
SELECT market_id, location_id, price_direction, count(*) AS scored_moves,
       count(*) FILTER (if(price_direction = 'UP', trend < -1e-9, trend > 1e-9)) AS hits,
       hits / scored_moves AS hit_rate
FROM price_moves JOIN trends USING (window_ts)
WHERE price_direction <> 'FLAT' AND trend IS NOT NULL
GROUP BY market_id, location_id, price_direction
