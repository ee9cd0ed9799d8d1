-- needs: price_changes, usable_readings
WITH winds AS (
    SELECT window_ts, location_id, first(wind_severity ORDER BY wind_speed DESC NULLS LAST) AS wind_severity
    FROM usable_readings
    GROUP BY window_ts, location_id
)
SELECT market_id, location_id, wind_severity, count(DISTINCT window_ts) AS window_count, count(*) AS tick_count,
       count(*) FILTER (price_change_pct NOT BETWEEN -5 AND 5) AS move_count, move_count / tick_count AS move_rate
FROM price_changes JOIN winds USING (window_ts)
GROUP BY market_id, location_id, wind_severity
