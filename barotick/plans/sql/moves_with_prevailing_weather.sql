-- needs: price_moves, usable_readings
SELECT market_id, m.event_time AS move_time, yes_price, price_change_pct,
       location_id, r.event_time AS reading_time, pressure_sea_level, wind_speed
FROM price_moves m
LEFT JOIN usable_readings r ON r.event_time BETWEEN m.event_time - INTERVAL 1 HOUR AND m.event_time
QUALIFY row_number() OVER (
    PARTITION BY market_id, m.event_time, yes_price, location_id
    ORDER BY r.event_time DESC, pressure_sea_level DESC NULLS LAST, wind_speed DESC NULLS LAST
) = 1
