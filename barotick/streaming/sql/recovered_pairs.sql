-- Arrival order, except that a market's first tick after the cutoff follows its latest silver row.
-- needs: arrival_order_pairs
WITH runs AS (
    SELECT *, ingested_at < TIMESTAMPTZ '2025-09-01 00:10:00+00' AS is_early FROM arrival_order_pairs
), recovered AS (
    SELECT market_id, last(yes_price ORDER BY event_time, yes_price) AS recovered_price
    FROM runs
    WHERE is_early AND prev_price IS NOT NULL AND event_time IS NOT NULL
    GROUP BY market_id
)
SELECT market_id, event_time, yes_price,
       coalesce(lag(yes_price) OVER in_run, if(is_early, NULL, recovered_price)) AS prev_price
FROM runs LEFT JOIN recovered USING (market_id)
WINDOW in_run AS (PARTITION BY market_id, is_early ORDER BY ingested_at, event_time NULLS FIRST, yes_price)
