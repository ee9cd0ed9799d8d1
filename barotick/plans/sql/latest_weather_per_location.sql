-- needs: usable_readings
WITH wind AS (
    SELECT DISTINCT ON (location_id) location_id, event_time AS wind_time, wind_speed, wind_severity
    FROM usable_readings WHERE wind_speed IS NOT NULL ORDER BY event_time DESC, wind_speed DESC
), pressure AS (
    SELECT DISTINCT ON (location_id) location_id, event_time AS pressure_time, pressure_sea_level
    FROM usable_readings WHERE pressure_sea_level IS NOT NULL ORDER BY event_time DESC, pressure_sea_level DESC
)
SELECT location_id, last_seen, wind_time, wind_speed, coalesce(wind_severity, 'CALM') AS wind_severity,
       pressure_time, pressure_sea_level
FROM (SELECT location_id, max(event_time) AS last_seen FROM usable_readings GROUP BY ALL)
LEFT JOIN wind USING (location_id)
LEFT JOIN pressure USING (location_id)
