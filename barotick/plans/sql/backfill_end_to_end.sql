-- needs: price_windows, weather_windows, history_ticks, backfill_weather_archive, backfill_weather_ingest
WITH all_ticks AS (
    SELECT market_id, event_time, yes_price FROM usable_ticks
    UNION ALL SELECT market_id, event_time, yes_price FROM history_ticks
), steps AS (
    SELECT *, lag(yes_price) OVER (PARTITION BY market_id ORDER BY event_time, yes_price) AS prev_price FROM all_ticks
), silver AS (
    SELECT 'price' AS feed, market_id AS series_id, event_time, yes_price AS value,
           round(((yes_price - prev_price) / nullif(prev_price, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2) AS change_pct
    FROM steps WHERE prev_price IS NOT NULL
    UNION ALL SELECT 'weather', location_id, event_time, pressure_sea_level, NULL FROM backfill_weather_archive
    UNION ALL SELECT 'weather', location_id, event_time, pressure_sea_level, NULL FROM backfill_weather_ingest
), enlarged AS (
    SELECT feed, series_id, floor(epoch(event_time) / 1800)::BIGINT * 1800 AS window_ts, avg(value) AS avg_value,
           count(*) AS row_count, count(*) FILTER (abs(change_pct) > 5) AS moves
    FROM silver WHERE series_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), live AS (
    SELECT 'price' AS feed, market_id AS series_id, window_ts, tick_count AS live_rows FROM price_windows
    UNION ALL SELECT 'weather', location_id, window_ts, reading_count FROM weather_windows
)
SELECT feed, series_id, window_ts, avg_value, row_count, coalesce(live_rows, 0) AS rows_before,
       CASE feed WHEN 'price' THEN moves END AS move_count
FROM enlarged LEFT JOIN live USING (feed, series_id, window_ts)
