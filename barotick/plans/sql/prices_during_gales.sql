-- needs: gale_episodes, usable_ticks
SELECT location_id, episode_start, episode_end, market_id, count(*) AS tick_count,
       first(yes_price ORDER BY event_time, yes_price) AS first_price,
       last(yes_price ORDER BY event_time, yes_price) AS last_price,
       min(yes_price) AS min_price, max(yes_price) AS max_price
FROM gale_episodes JOIN usable_ticks ON event_time BETWEEN episode_start AND episode_end
GROUP BY ALL
