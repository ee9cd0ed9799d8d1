-- needs: weather_windows
SELECT * EXCLUDE (avg_precip_prob) FROM weather_windows
