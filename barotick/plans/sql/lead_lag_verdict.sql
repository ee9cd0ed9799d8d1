-- needs: move_nearest_forecast_change
SELECT market_id, location_id, count(*) AS matched_moves,
       count(*) FILTER (delay_seconds > 0) AS market_first,
       count(*) FILTER (delay_seconds < 0) AS weather_first,
       count(*) FILTER (delay_seconds = 0) AS simultaneous,
       median(delay_seconds) AS median_delay_seconds,
       CASE sign(market_first - weather_first)
           WHEN 1 THEN 'MARKET_LEADS' WHEN -1 THEN 'WEATHER_LEADS' ELSE 'ALIGNED' END AS verdict
FROM move_nearest_forecast_change
GROUP BY market_id, location_id
