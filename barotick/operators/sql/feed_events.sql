-- Both bronze tables in one shape.
SELECT *, floor(epoch(event_time) / 1800)::BIGINT * 1800 AS window_ts
FROM (
    SELECT 'price' AS feed, market_id AS series_id, yes_price AS value, event_time, ingested_at FROM market_ticks
    UNION ALL
    SELECT 'weather', location_id, pressure_sea_level, event_time, ingested_at FROM weather_readings
)
