-- The gold signals of each `build` in `inputs`, which holds ticks and readings side by side.
-- Means are exact: values are summed as whole numbers of 1e-18, and rounded by integer division.
WITH kept AS (
    SELECT *, floor(epoch(event_time) / 1800)::BIGINT * 1800 AS window_ts
    FROM inputs
    WHERE event_time IS NOT NULL AND (location_id IS NOT NULL OR (market_id IS NOT NULL AND yes_price IS NOT NULL))
    QUALIFY location_id IS NOT NULL
        OR row_number() OVER (PARTITION BY build, market_id ORDER BY event_time, yes_price) > 1
), measured AS (
    SELECT build, window_ts, market_id, location_id, unnest([1, 2, 3, 4, 5]) AS place,
           unnest([yes_price, wind_speed, pressure_sea_level, humidity, precipitation_probability]) AS value,
           unnest([10000, 100, 100, 10, 10]) AS scale
    FROM kept
), totals AS (
    SELECT build, window_ts, market_id, location_id, place, scale, count(*) AS row_count,
           sum(replace(value::VARCHAR::DECIMAL(38, 18)::VARCHAR, '.', '')::HUGEINT) AS total,
           count(value) * (1000000000000000000::HUGEINT // scale) AS unit
    FROM measured
    GROUP BY build, window_ts, market_id, location_id, place, scale
), means AS (
    SELECT build, window_ts, market_id, location_id, row_count,
           list(sign(total) * ((2 * abs(total) + unit) // (2 * unit)) / scale ORDER BY place) AS mean
    FROM totals
    GROUP BY ALL
)
SELECT build, window_ts, p.market_id, p.mean[1] AS avg_yes_price, p.row_count AS tick_count, w.location_id,
       w.mean[2] AS avg_wind_speed, w.mean[3] AS avg_pressure, w.mean[4] AS avg_humidity, w.mean[5] AS avg_precip_prob
FROM means p JOIN means w USING (build, window_ts)
WHERE p.market_id IS NOT NULL AND w.location_id IS NOT NULL
