-- Every event time with the half hour nearest to it. Quarter past and quarter to go to the full hour.
-- needs: feed_events
WITH hours AS (
    SELECT DISTINCT event_time, floor(epoch(event_time) / 3600)::BIGINT * 3600 AS hour_ts,
           epoch_us(event_time) - hour_ts * 1000000 AS micros
    FROM feed_events
)
SELECT event_time,
       hour_ts + CASE WHEN micros <= 900000000 THEN 0 WHEN micros < 2700000000 THEN 1800 ELSE 3600 END AS nearest_ts
FROM hours
