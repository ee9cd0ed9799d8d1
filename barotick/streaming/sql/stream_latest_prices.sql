-- needs: usable_ticks
WITH quotes AS (
    SELECT market_id, event_time, max(yes_price) AS price, count(*) AS ticks FROM usable_ticks GROUP BY ALL
), newest_first AS (
    SELECT market_id, list(event_time ORDER BY event_time DESC) AS times,
           list(price ORDER BY event_time DESC) AS prices, sum(ticks)::BIGINT AS tick_count
    FROM quotes
    GROUP BY market_id
)
SELECT market_id, times[1] AS latest_time, prices[1] AS latest_price, times[2] AS previous_time,
       prices[2] AS previous_price, prices[1] - prices[2] AS price_delta, tick_count
FROM newest_first
