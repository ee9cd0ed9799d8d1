-- needs: lead_lag_correlation
WITH strongest AS (
    FROM lead_lag_correlation
    QUALIFY max(abs(correlation)) OVER (PARTITION BY market_id, location_id) - abs(correlation) <= 1e-9
)
SELECT market_id, location_id, lag_windows, lag_windows * 30 AS lag_minutes, pair_count, correlation,
       CASE sign(lag_windows) WHEN 1 THEN 'MARKET_LEADS' WHEN -1 THEN 'WEATHER_LEADS' ELSE 'ALIGNED' END AS verdict
FROM strongest
QUALIFY row_number() OVER (PARTITION BY market_id, location_id ORDER BY abs(lag_windows), lag_windows) = 1
