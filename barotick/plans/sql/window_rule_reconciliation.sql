-- needs: price_changes, nearest_half_hours
WITH placed AS (
    SELECT market_id, yes_price, window_ts AS gold, nearest_ts AS mart,
           unnest(list_distinct([window_ts, nearest_ts])) AS either
    FROM price_changes JOIN nearest_half_hours USING (event_time)
)
SELECT market_id, either AS window_ts,
       count(*) FILTER (gold = either) AS gold_ticks,
       count(*) FILTER (mart = either) AS mart_ticks,
       count(*) FILTER (gold = mart) AS shared_ticks,
       avg(yes_price) FILTER (gold = either) AS gold_price,
       avg(yes_price) FILTER (mart = either) AS mart_price
FROM placed
GROUP BY market_id, either
