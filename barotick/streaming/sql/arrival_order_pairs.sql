-- Each tick with the price received before it.
SELECT *,
       lag(yes_price) OVER (PARTITION BY market_id ORDER BY ingested_at, event_time NULLS FIRST, yes_price)
           AS prev_price
FROM market_ticks
WHERE market_id IS NOT NULL AND yes_price IS NOT NULL
