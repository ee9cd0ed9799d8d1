-- Every reading with its wind class and pressure anomaly. Rounding goes through the decimal text.
SELECT *,
       round((pressure_sea_level - 1013.25)::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE AS pressure_anomaly,
       CASE WHEN wind_speed >= 33 THEN 'HURRICANE'
            WHEN wind_speed >= 17 THEN 'GALE'
            WHEN wind_speed >= 7 THEN 'MODERATE'
            ELSE 'CALM' END AS wind_severity
FROM weather_readings
