-- needs: move_change_delays
SELECT * EXCLUDE (pressure_sea_level)
FROM move_change_delays
QUALIFY row_number() OVER (
    PARTITION BY market_id, move_time, yes_price, location_id
    ORDER BY abs(delay_seconds), change_time, pressure_sea_level
) = 1
