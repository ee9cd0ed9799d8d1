-- needs: weather_windows
SELECT * EXCLUDE (reading_count, avg_precip_prob) FROM weather_windows
