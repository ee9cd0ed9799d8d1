-- needs: usable_ticks
WITH quotes AS (
    SELECT market_id, window_ts, epoch_us(event_time) AS since, max(yes_price) AS price FROM usable_ticks GROUP BY ALL
), stands AS (
    SELECT *, lead(since) OVER (PARTITION BY market_id ORDER BY since) AS replaced FROM quotes
), pieces AS (
    SELECT market_id, price, window_ts + later * 1800 AS piece_ts,
           least(replaced, since + 3600000000, (piece_ts + 1800) * 1000000)
               - greatest(since, piece_ts * 1000000) AS stood
    FROM stands, range(3) steps (later)
    WHERE replaced IS NOT NULL
)
SELECT market_id, piece_ts AS window_ts, sum(stood) / 1e6 AS covered_seconds,
       sum(price * stood) / sum(stood) AS weighted_price
FROM pieces
WHERE stood > 0
GROUP BY market_id, piece_ts
