-- Each tick with the price before it in event-time order.
-- needs: usable_ticks
SELECT *, lag(yes_price) OVER (PARTITION BY market_id ORDER BY event_time, yes_price, ingested_at) AS prev_price
FROM usable_ticks
