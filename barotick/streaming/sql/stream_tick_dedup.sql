-- needs: usable_ticks
SELECT market_id, event_time, yes_price, ingested_at
FROM usable_ticks
QUALIFY row_number() OVER (PARTITION BY market_id, event_time ORDER BY ingested_at, yes_price) = 1
