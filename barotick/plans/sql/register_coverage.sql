-- needs: feed_events
WITH listed AS (
    SELECT 'price' AS feed, market_id AS series_id, true AS is_listed FROM markets
    UNION ALL
    SELECT 'weather', location_id, true FROM locations
)
SELECT feed, series_id,
       CASE WHEN count(ingested_at) = 0 THEN 'silent' WHEN is_listed THEN 'covered' ELSE 'unlisted' END AS coverage,
       count(ingested_at) AS row_count, min(event_time) AS first_event, max(event_time) AS last_event,
       count(DISTINCT window_ts) AS window_count
FROM feed_events FULL JOIN listed USING (feed, series_id)
WHERE series_id IS NOT NULL
GROUP BY feed, series_id, is_listed
