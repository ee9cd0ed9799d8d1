-- needs: price_moves
SELECT event_time, market_id, yes_price, price_change, price_change_pct, abs_change_pct, price_direction
FROM price_moves
