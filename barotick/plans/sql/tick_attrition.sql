-- needs: event_order_pairs, usable_readings
WITH fates AS (
    SELECT event_time,
           CASE WHEN prev_price IS NULL THEN 'first'
                WHEN window_ts IN (SELECT window_ts FROM usable_readings) THEN 'gold'
                ELSE 'without weather' END AS fate
    FROM event_order_pairs
    UNION ALL
    SELECT event_time, 'incomplete' FROM market_ticks WHERE market_id IS NULL OR event_time IS NULL OR yes_price IS NULL
)
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_date, count(*) AS bronze_ticks,
       count(*) FILTER (fate = 'incomplete') AS incomplete_ticks,
       count(*) FILTER (fate = 'first') AS first_ticks,
       count(*) FILTER (fate = 'without weather') AS without_weather_ticks,
       count(*) FILTER (fate = 'gold') AS gold_ticks, 0::BIGINT AS unexplained_ticks
FROM fates
GROUP BY event_date
