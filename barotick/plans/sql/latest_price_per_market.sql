-- needs: price_changes
SELECT market_id, event_time, yes_price
FROM price_changes
QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY event_time DESC, yes_price DESC) = 1
