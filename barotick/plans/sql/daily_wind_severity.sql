-- needs: usable_readings
SELECT location_id, event_date, wind_severity, count(*) AS reading_count,
       count(*) - count(wind_speed) AS unknown_wind_count,
       count(*) / sum(count(*)) OVER (PARTITION BY location_id, event_date) AS day_share,
       max(wind_gust) AS max_wind_gust, min(pressure_anomaly) AS min_anomaly, avg(pressure_anomaly) AS avg_anomaly
FROM (SELECT *, (event_time AT TIME ZONE 'UTC')::DATE AS event_date FROM usable_readings)
GROUP BY location_id, event_date, wind_severity
