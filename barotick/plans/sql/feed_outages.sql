-- needs: feed_events
WITH neighbours AS (
    SELECT *, lag(window_ts) OVER in_order + 1800 AS empty_from, lag(event_time) OVER in_order AS last_event_before
    FROM (SELECT unnest([feed, 'both']) AS scope, event_time, window_ts FROM feed_events WHERE event_time IS NOT NULL)
    WINDOW in_order AS (PARTITION BY scope ORDER BY event_time)
)
SELECT scope, to_timestamp(empty_from) AS outage_start, to_timestamp(window_ts) AS outage_end,
       (window_ts - empty_from) // 1800 AS missing_windows, last_event_before, event_time AS first_event_after
FROM neighbours
WHERE empty_from < window_ts
