-- needs: pressure_forecasts
WITH actuals AS (
    SELECT location_id, floor(epoch(event_time) / 60)::BIGINT AS target_minute, avg(pressure_sea_level) AS actual
    FROM weather_readings
    GROUP BY ALL
)
SELECT location_id, target_minute - polled_minute AS horizon_minutes, count(*) AS forecast_count,
       avg(forecast - actual) AS bias, avg(abs(forecast - actual)) AS mean_abs_error
FROM pressure_forecasts JOIN actuals USING (location_id, target_minute)
WHERE actual IS NOT NULL
GROUP BY ALL
