-- needs: price_pressure_pairs
SELECT market_id, window_ts, to_timestamp(window_ts) AS window_start, avg_yes_price, avg_pressure
FROM price_pressure_pairs
WHERE location_id = 'port_avelin'
