-- needs: price_moves
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS move_date,
       row_number() OVER (
           PARTITION BY move_date ORDER BY abs_change_pct DESC, event_time, market_id, yes_price
       )::INTEGER AS move_rank,
       market_id, event_time, yes_price, price_change_pct
FROM price_moves
QUALIFY move_rank <= 10
