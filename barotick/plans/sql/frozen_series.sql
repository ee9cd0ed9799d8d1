-- needs: feed_events
WITH flat AS (
    SELECT feed, series_id, window_ts, min(value) AS frozen_value, count(*) AS row_count
    FROM feed_events
    WHERE series_id IS NOT NULL AND window_ts IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT value) = 1
), flagged AS (
    SELECT *, lag(window_ts) OVER in_order = window_ts - 1800
              AND lag(frozen_value) OVER in_order = frozen_value AS goes_on
    FROM flat
    WINDOW in_order AS (PARTITION BY feed, series_id ORDER BY window_ts)
), numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY feed, series_id ORDER BY window_ts) AS run
    FROM flagged
)
SELECT feed, series_id, frozen_value, to_timestamp(min(window_ts)) AS frozen_from,
       to_timestamp(max(window_ts) + 1800) AS frozen_until, count(*) AS window_count,
       sum(row_count)::BIGINT AS row_count
FROM numbered
GROUP BY feed, series_id, frozen_value, run
HAVING count(*) >= 4
