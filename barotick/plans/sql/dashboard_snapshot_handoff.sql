-- needs: usable_ticks, usable_readings
WITH exports(export_number, cutoff) AS (
    VALUES (1, TIMESTAMPTZ '2025-09-01 00:10:00+00'), (2, TIMESTAMPTZ 'infinity')
), exported AS (
    SELECT export_number, 'price' AS feed, market_id AS series_id, window_ts, yes_price AS value
    FROM usable_ticks JOIN exports ON ingested_at < cutoff
    QUALIFY row_number() OVER (PARTITION BY export_number, market_id ORDER BY event_time, yes_price) > 1
    UNION ALL
    SELECT export_number, 'weather', location_id, window_ts, pressure_sea_level
    FROM usable_readings JOIN exports ON ingested_at < cutoff
)
SELECT export_number, feed, series_id, count(*) AS row_count, min(window_ts) AS first_window_ts,
       max(window_ts) AS last_window_ts, sum(mean) AS value_sum
FROM (SELECT export_number, feed, series_id, window_ts, avg(value) AS mean FROM exported GROUP BY ALL)
GROUP BY ALL
