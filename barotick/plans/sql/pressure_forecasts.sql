-- Every forecast pressure, with the minute that it is for and the minute in which it was polled.
WITH entries AS (
    SELECT location_id, polled_at, unnest(try_cast(payload AS JSON) -> '$.timelines.minutely[*]') AS entry
    FROM forecast_responses
    WHERE http_status < 400
)
SELECT location_id, floor(epoch(polled_at) / 60)::BIGINT AS polled_minute,
       floor(epoch(try_cast(entry ->> 'time' AS TIMESTAMPTZ)) / 60)::BIGINT AS target_minute,
       try_cast(concat(entry -> '$.values.pressureSeaLevel') AS DOUBLE) AS forecast
FROM entries
WHERE target_minute IS NOT NULL AND forecast IS NOT NULL
