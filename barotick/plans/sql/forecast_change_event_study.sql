-- needs: forecast_changes, price_windows
SELECT base.market_id, location_id, change_direction,
       ((other.window_ts - base.window_ts) // 1800)::INTEGER AS offset_windows,
       count(*) AS event_count, avg(other.avg_yes_price - base.avg_yes_price) AS avg_response
FROM forecast_changes
JOIN price_windows base ON base.window_ts = floor(epoch(event_time) / 1800)::BIGINT * 1800
JOIN price_windows other ON other.market_id = base.market_id AND abs(other.window_ts - base.window_ts) <= 6 * 1800
GROUP BY ALL
