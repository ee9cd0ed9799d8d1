-- A percent change rounds to more than 5 exactly when it is at least 5.005.
-- needs: usable_ticks
WITH neighbours AS (
    SELECT market_id, yes_price,
           lag(yes_price) OVER (PARTITION BY market_id ORDER BY event_time, yes_price, ingested_at, id) AS by_event,
           lag(yes_price) OVER (PARTITION BY market_id ORDER BY ingested_at, event_time, yes_price, id) AS by_arrival
    FROM (SELECT *, row_number() OVER () AS id FROM usable_ticks)
), flagged AS (
    SELECT market_id,
           coalesce(abs((yes_price - by_event) / nullif(by_event, 0) * 100) >= 5.005, false) AS event_move,
           coalesce(abs((yes_price - by_arrival) / nullif(by_arrival, 0) * 100) >= 5.005, false) AS arrival_move
    FROM neighbours
)
SELECT market_id, count(*) AS tick_count,
       count(*) FILTER (event_move) AS event_order_moves, count(*) FILTER (arrival_move) AS arrival_order_moves,
       count(*) FILTER (arrival_move AND NOT event_move) AS false_moves,
       count(*) FILTER (event_move AND NOT arrival_move) AS missed_moves
FROM flagged
GROUP BY market_id
