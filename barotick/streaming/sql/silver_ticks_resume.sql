-- needs: recovered_pairs as paired, rounded_changes
SELECT event_time, market_id, yes_price, prev_price, price_change, price_change_pct, price_direction
FROM rounded_changes
