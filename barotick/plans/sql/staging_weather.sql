-- needs: silver_weather_stream
SELECT * EXCLUDE (wind_direction, weather_code) RENAME (precipitation_probability AS precip_probability)
FROM silver_weather_stream
