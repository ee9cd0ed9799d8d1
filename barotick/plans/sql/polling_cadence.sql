-- needs: feed_events
WITH gaps AS (
    SELECT feed, series_id, (micros - lag(micros) OVER (PARTITION BY feed, series_id ORDER BY micros)) / 1e6 AS gap
    FROM (SELECT DISTINCT feed, series_id, epoch_us(event_time) AS micros FROM feed_events)
    WHERE series_id IS NOT NULL AND micros IS NOT NULL
), sorted AS (
    SELECT feed, series_id, count(*) AS n, list(gap ORDER BY gap) AS gap FROM gaps WHERE gap IS NOT NULL GROUP BY ALL
)
SELECT feed, series_id, n AS gap_count, gap[1] AS min_gap_seconds, gap[(n * 50 + 99) // 100] AS median_gap_seconds,
       gap[(n * 95 + 99) // 100] AS p95_gap_seconds, gap[n] AS max_gap_seconds
FROM sorted
