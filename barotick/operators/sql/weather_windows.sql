-- The 30-minute weather series.
-- needs: usable_readings
SELECT window_ts, location_id, count(*) AS reading_count,
       avg(pressure_sea_level) AS avg_pressure, avg(wind_speed) AS avg_wind_speed, avg(humidity) AS avg_humidity,
       avg(temperature) AS avg_temperature, avg(precipitation_probability) AS avg_precip_prob
FROM usable_readings
GROUP BY ALL
