-- needs: usable_ticks
SELECT window_ts, market_id, avg(yes_price) AS avg_yes_price, min(yes_price) AS min_price,
       max(yes_price) AS max_price, count(*) AS tick_count
FROM usable_ticks
WHERE to_timestamp(window_ts + 1800 + 600) <= (SELECT max(event_time) FROM usable_ticks)
GROUP BY ALL
