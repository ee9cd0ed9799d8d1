-- needs: usable_readings
WITH spaced AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER in_order AS pause
    FROM usable_readings
    WHERE wind_speed >= 17
    WINDOW in_order AS (PARTITION BY location_id ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 3600000000) OVER (PARTITION BY location_id ORDER BY event_time) AS episode
    FROM spaced
)
SELECT location_id, min(event_time) AS episode_start, max(event_time) AS episode_end, count(*) AS reading_count,
       max(wind_speed) AS peak_wind_speed, first(event_time ORDER BY wind_speed DESC, event_time) AS peak_time,
       min(pressure_sea_level) AS min_pressure, first(wind_severity ORDER BY wind_speed DESC) AS wind_severity
FROM numbered
GROUP BY location_id, episode
