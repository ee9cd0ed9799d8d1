-- The 30-minute price series.
-- needs: event_order_pairs
SELECT window_ts, market_id, avg(yes_price) AS avg_yes_price, count(*) AS tick_count
FROM event_order_pairs
WHERE prev_price IS NOT NULL
GROUP BY ALL
