-- needs: backfill_weather_archive, weather_windows
WITH archived AS (
    SELECT floor(epoch(event_time) / 1800)::BIGINT * 1800 AS window_ts, location_id,
           avg(pressure_sea_level) AS pressure, avg(wind_speed) AS wind_speed, avg(humidity) AS humidity,
           avg(temperature) AS temperature
    FROM backfill_weather_archive
    GROUP BY ALL
), differences AS (
    SELECT location_id, unnest(['pressure', 'wind_speed', 'humidity', 'temperature']) AS measure,
           unnest([pressure - avg_pressure, wind_speed - avg_wind_speed, humidity - avg_humidity,
                   temperature - avg_temperature]) AS difference
    FROM archived JOIN weather_windows USING (window_ts, location_id)
)
SELECT location_id, measure, count(*) AS window_count, avg(difference) AS bias,
       avg(abs(difference)) AS mean_abs_error, max(abs(difference)) AS max_abs_error
FROM differences
WHERE difference IS NOT NULL
GROUP BY ALL
