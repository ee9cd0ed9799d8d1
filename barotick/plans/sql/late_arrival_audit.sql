-- needs: feed_events
WITH marked AS (
    SELECT *, greatest(max(epoch_us(event_time)) OVER earlier - epoch_us(event_time), 0) / 1e6 AS lateness
    FROM feed_events
    WHERE event_time IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY feed ORDER BY epoch_us(ingested_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT feed, (ingested_at AT TIME ZONE 'UTC')::DATE AS ingest_date, count(*) AS row_count,
       count(*) FILTER (lateness > 0) AS out_of_order_rows, count(*) FILTER (lateness > 600) AS too_late_rows,
       max(lateness) AS max_lateness_seconds
FROM marked
GROUP BY feed, ingest_date
