-- needs: price_changes, usable_readings, nearest_half_hours
SELECT nearest_ts AS window_ts, to_timestamp(nearest_ts) AS window_start, * EXCLUDE (nearest_ts)
FROM (
    SELECT nearest_ts, market_id, avg(yes_price), avg(price_change_pct), count(*)
    FROM price_changes JOIN nearest_half_hours USING (event_time)
    GROUP BY ALL
) prices (nearest_ts, market_id, avg_yes_price, avg_price_change_pct, tick_count)
JOIN (
    SELECT nearest_ts, location_id, avg(wind_speed), avg(pressure_sea_level), avg(humidity),
           avg(precipitation_probability)
    FROM usable_readings JOIN nearest_half_hours USING (event_time)
    GROUP BY ALL
) weather (nearest_ts, location_id, avg_wind_speed, avg_pressure, avg_humidity, avg_precip_prob) USING (nearest_ts)
