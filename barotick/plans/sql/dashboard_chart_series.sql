-- needs: price_windows, weather_windows
SELECT window_ts, to_timestamp(window_ts) AS window_start, avg_yes_price, avg_pressure
FROM (FROM price_windows WHERE market_id = 'major_storm_landfall_season')
FULL JOIN (FROM weather_windows WHERE location_id = 'port_avelin' AND avg_pressure IS NOT NULL) USING (window_ts)
