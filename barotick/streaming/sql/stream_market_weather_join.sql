-- needs: stream_price_windows, weather_windows
SELECT window_ts, market_id, avg_yes_price, tick_count,
       location_id, avg_wind_speed, avg_pressure, avg_humidity, avg_precip_prob
FROM stream_price_windows JOIN weather_windows USING (window_ts)
WHERE to_timestamp(window_ts + 1800 + 600) <= (SELECT max(event_time) FROM usable_readings)
