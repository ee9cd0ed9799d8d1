-- needs: enriched_readings
SELECT event_time, location_id, forecast_time, wind_speed, wind_gust, wind_direction, pressure_sea_level,
       pressure_anomaly, humidity, precipitation_probability, temperature, weather_code, wind_severity
FROM enriched_readings
