-- needs: price_windows
SELECT a.market_id, a.window_ts, a.avg_yes_price - b.avg_yes_price AS step
FROM price_windows a
JOIN price_windows b ON b.market_id = a.market_id AND b.window_ts = a.window_ts - 1800
