WITH sightings AS (
    SELECT DISTINCT market_id, event_time AS last_seen, event_time + INTERVAL 30 MINUTES AS alert_time
    FROM market_ticks
    WHERE market_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT *
FROM sightings
QUALIFY coalesce(lead(last_seen) OVER (PARTITION BY market_id ORDER BY last_seen) > alert_time, true)
    AND alert_time + INTERVAL 10 MINUTES < max(last_seen) OVER ()
