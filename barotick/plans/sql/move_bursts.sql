-- needs: price_moves
WITH spaced AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER in_order AS pause
    FROM price_moves
    WINDOW in_order AS (PARTITION BY market_id ORDER BY event_time, yes_price)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY market_id ORDER BY event_time) AS burst
    FROM spaced
)
SELECT market_id, min(event_time) AS burst_start, max(event_time) AS burst_end, count(*) AS move_count,
       first(prev_price ORDER BY event_time, yes_price) AS price_before,
       last(yes_price ORDER BY event_time, yes_price) AS price_after,
       max(abs_change_pct) AS max_abs_change_pct
FROM numbered
GROUP BY market_id, burst
