-- Every move with every forecast change within three hours of it.
-- needs: price_moves, forecast_changes
SELECT market_id, m.event_time AS move_time, yes_price, price_change_pct,
       location_id, c.event_time AS change_time, pressure_sea_level, pressure_change,
       (epoch_us(c.event_time) - epoch_us(m.event_time)) / 1e6 AS delay_seconds
FROM price_moves m
JOIN forecast_changes c ON abs(epoch_us(c.event_time) - epoch_us(m.event_time)) <= 10800000000
