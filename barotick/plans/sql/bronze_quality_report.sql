-- needs: feed_events
WITH dated AS (
    SELECT *, (event_time AT TIME ZONE 'UTC')::DATE AS event_date,
           series_id IS NOT NULL AND event_time IS NOT NULL AS has_key,
           row_number() OVER same_key AS copy, count(DISTINCT value) OVER same_key AS versions
    FROM feed_events
    WINDOW same_key AS (PARTITION BY feed, series_id, event_time)
)
SELECT feed, event_date, count(*) AS row_count, count(*) - count(series_id) AS null_ids,
       count(*) - count(value) AS null_values, count(*) FILTER (has_key AND copy > 1) AS surplus_rows,
       count(*) FILTER (has_key AND copy = 1 AND versions > 1) AS conflicting_keys
FROM dated
GROUP BY feed, event_date
