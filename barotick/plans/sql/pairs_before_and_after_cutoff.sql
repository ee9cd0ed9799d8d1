-- Each tick with its previous price among all ticks, and among those that arrived before the cutoff.
-- needs: usable_ticks
WITH placed AS (
    SELECT *, ingested_at < TIMESTAMPTZ '2025-09-01 00:10:00+00' AS is_early,
           row_number() OVER (PARTITION BY market_id ORDER BY event_time, yes_price, ingested_at) AS place
    FROM usable_ticks
)
SELECT *,
       lag(yes_price) OVER (PARTITION BY market_id ORDER BY place) AS prev_price,
       if(is_early, lag(yes_price) OVER (PARTITION BY market_id, is_early ORDER BY place), NULL) AS early_prev_price
FROM placed
