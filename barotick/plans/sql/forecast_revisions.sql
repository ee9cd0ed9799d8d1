WITH lists AS (
    SELECT *, try_cast(payload AS JSON) -> '$.timelines.minutely[*]' AS entries
    FROM forecast_polls WHERE http_status < 400
), entries AS (
    SELECT response_id, location_id, polled_at, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM lists
), readable AS (
    SELECT *, floor(epoch(try_cast(entry ->> 'time' AS TIMESTAMPTZ)) / 60)::BIGINT AS target_minute,
           try_cast(concat(entry -> '$.values.pressureSeaLevel') AS DOUBLE) AS forecast
    FROM entries
    WHERE target_minute IS NOT NULL AND forecast IS NOT NULL
        AND regexp_matches(entry ->> 'time', '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d')
), forecasts AS (
    SELECT response_id, target_minute, arg_max(forecast, place) AS forecast FROM readable GROUP BY ALL
), polls AS (
    SELECT *, lag(polled_at) OVER earlier AS prev_polled_at, lag(response_id) OVER earlier AS prev_id
    FROM (SELECT location_id, polled_at, max(response_id) AS response_id FROM readable GROUP BY ALL)
    WINDOW earlier AS (PARTITION BY location_id ORDER BY polled_at)
)
SELECT polls.response_id, location_id, polled_at, prev_polled_at, count(older.forecast) AS shared_minutes,
       avg(newer.forecast - older.forecast) AS mean_revision,
       avg(abs(newer.forecast - older.forecast)) AS mean_abs_revision,
       max(abs(newer.forecast - older.forecast)) AS max_abs_revision
FROM polls
JOIN forecasts AS newer ON newer.response_id = polls.response_id
LEFT JOIN forecasts AS older ON older.response_id = prev_id AND older.target_minute = newer.target_minute
GROUP BY ALL
