-- The ticks that are not late at all, each with the price accepted before it.
-- needs: tick_lateness
SELECT *, lag(yes_price) OVER (PARTITION BY market_id ORDER BY ingested_at, event_time, yes_price) AS prev_price
FROM tick_lateness
WHERE lateness <= 0
