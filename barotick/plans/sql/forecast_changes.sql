-- needs: usable_readings
WITH steps AS (
    SELECT location_id, event_time, pressure_sea_level,
           lag(pressure_sea_level) OVER (PARTITION BY location_id ORDER BY event_time, pressure_sea_level)
               AS prev_pressure
    FROM usable_readings
    WHERE pressure_sea_level IS NOT NULL
)
SELECT *,
       round((pressure_sea_level - prev_pressure)::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE AS pressure_change,
       if(pressure_change > 0, 'RISE', 'FALL') AS change_direction
FROM steps
WHERE abs(pressure_change) > 1
