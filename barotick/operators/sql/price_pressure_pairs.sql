-- Every market's price with every location's weather, in the windows that have a pressure.
-- needs: price_windows, weather_windows
SELECT * FROM price_windows JOIN weather_windows USING (window_ts) WHERE avg_pressure IS NOT NULL
