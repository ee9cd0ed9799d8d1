-- needs: feed_events
WITH occupied AS (
    SELECT *, lag(window_ts) OVER (PARTITION BY feed, series_id ORDER BY window_ts) + 1800 AS empty_from
    FROM (SELECT DISTINCT feed, series_id, window_ts FROM feed_events)
    WHERE series_id IS NOT NULL AND window_ts IS NOT NULL
)
SELECT feed, series_id, to_timestamp(empty_from) AS gap_start, to_timestamp(window_ts) AS gap_end,
       (window_ts - empty_from) // 1800 AS missing_windows
FROM occupied
WHERE empty_from < window_ts
