-- needs: decoded_payloads
SELECT message_id, ts, location_id, forecast_time, wind_speed, wind_gust, wind_direction, pressure_sea_level,
       humidity, precipitation_probability, temperature, weather_code, event_time
FROM decoded_payloads
WHERE feed = 'weather'
