-- needs: decoded_payloads
SELECT ts, location_id, forecast_time, wind_speed, wind_gust, wind_direction, pressure_sea_level, humidity,
       precipitation_probability, temperature, weather_code, event_time
FROM (FROM weather_readings UNION ALL BY NAME FROM decoded_payloads WHERE feed = 'history')
