-- Each forecast response with its current minute, and whether that can be used.
SELECT *,
       replace(strftime(polled_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS ts,
       try_cast(payload AS JSON) -> '$.timelines.minutely[0]' AS entry,
       coalesce(json_exists(entry, '$.time') AND json_type(entry, '$.values') = 'OBJECT', false) AS usable
FROM forecast_responses
