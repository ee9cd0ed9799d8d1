-- Readings with a location and a time, and their 30-minute window.
-- needs: enriched_readings
SELECT *, floor(epoch(event_time) / 1800)::BIGINT * 1800 AS window_ts
FROM enriched_readings
WHERE location_id IS NOT NULL AND event_time IS NOT NULL
