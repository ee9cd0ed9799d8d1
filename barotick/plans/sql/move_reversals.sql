-- needs: price_moves
WITH quotes AS (
    SELECT market_id, event_time AS quote_time, max(yes_price) AS quote FROM usable_ticks GROUP BY ALL
), moves AS (
    SELECT market_id, event_time AS move_time, yes_price, prev_price, event_time + INTERVAL 30 MINUTE AS horizon
    FROM price_moves
), followed AS (
    SELECT moves.*, quote_time, quote,
           quote_time > move_time AND horizon <= (SELECT max(event_time) FROM usable_ticks) AS is_observed
    FROM moves ASOF JOIN quotes ON quotes.market_id = moves.market_id AND horizon >= quote_time
)
SELECT market_id, move_time, yes_price, prev_price, CASE WHEN is_observed THEN quote_time END AS later_time,
       CASE WHEN is_observed THEN quote END AS later_price,
       (later_price - prev_price) / (yes_price - prev_price) AS retained_share
FROM followed
