-- The ticks that are at most 10 minutes late, each with the price before it in event-time order.
-- needs: tick_lateness
SELECT *, lag(yes_price) OVER (PARTITION BY market_id ORDER BY event_time, yes_price) AS prev_price
FROM tick_lateness
WHERE lateness <= 600000000
