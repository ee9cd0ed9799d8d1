-- needs: price_changes
SELECT event_time, market_id, yes_price, prev_price, price_change, price_change_pct, price_direction FROM price_changes
