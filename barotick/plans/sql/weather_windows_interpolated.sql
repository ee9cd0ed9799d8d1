-- needs: backfill_weather_archive
WITH measured AS (
    SELECT location_id, floor(epoch(event_time) / 1800)::BIGINT * 1800 AS window_ts,
           avg(pressure_sea_level) AS avg_pressure
    FROM (FROM weather_readings UNION ALL BY NAME FROM backfill_weather_archive)
    WHERE location_id IS NOT NULL AND event_time IS NOT NULL AND pressure_sea_level IS NOT NULL
    GROUP BY ALL
), neighbours AS (
    SELECT *, (lead(window_ts) OVER in_order - window_ts) // 1800 AS distance,
           lead(avg_pressure) OVER in_order AS next_pressure
    FROM measured
    WINDOW in_order AS (PARTITION BY location_id ORDER BY window_ts)
)
SELECT *, false AS interpolated FROM measured
UNION ALL
SELECT location_id, window_ts + step * 1800, avg_pressure + (next_pressure - avg_pressure) * step / distance, true
FROM neighbours, range(1, 4) steps (step)
WHERE distance <= 4 AND step < distance
