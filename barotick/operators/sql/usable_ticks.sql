-- Ticks with a market, a time and a price, and their 30-minute window.
SELECT market_id, event_time, yes_price, ingested_at,
       floor(epoch(event_time) / 1800)::BIGINT * 1800 AS window_ts
FROM market_ticks
WHERE market_id IS NOT NULL AND event_time IS NOT NULL AND yes_price IS NOT NULL
