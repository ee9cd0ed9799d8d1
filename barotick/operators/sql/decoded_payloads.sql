-- The tick messages, weather messages and history lines, read with the fields of both feeds.
WITH payloads AS (
    SELECT 'price' AS feed, message_id, received_at, payload FROM tick_messages
    UNION ALL SELECT 'weather', message_id, received_at, payload FROM weather_messages
    UNION ALL SELECT 'history', line_id, NULL, json_line FROM weather_backfill WHERE regexp_matches(json_line, '[^ \t]')
), objects AS (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN try_cast(payload AS JSON) END AS body
    FROM payloads
)
SELECT *,
       body ->> 'ts' AS ts,
       body ->> 'market_id' AS market_id,
       body ->> 'token_id' AS token_id,
       body ->> 'location_id' AS location_id,
       body ->> 'forecast_time' AS forecast_time,
       try_cast(concat(body -> 'yes_price') AS DOUBLE) AS yes_price,
       try_cast(concat(body -> 'windSpeed') AS DOUBLE) AS wind_speed,
       try_cast(concat(body -> 'windGust') AS DOUBLE) AS wind_gust,
       try_cast(concat(body -> 'windDirection') AS DOUBLE) AS wind_direction,
       try_cast(concat(body -> 'pressureSeaLevel') AS DOUBLE) AS pressure_sea_level,
       try_cast(regexp_extract(concat(body -> 'humidity'), '^-?\d+$') AS INTEGER) AS humidity,
       try_cast(regexp_extract(concat(body -> 'precipitationProbability'), '^-?\d+$') AS INTEGER)
           AS precipitation_probability,
       try_cast(concat(body -> 'temperature') AS DOUBLE) AS temperature,
       try_cast(regexp_extract(concat(body -> 'weatherCode'), '^-?\d+$') AS INTEGER) AS weather_code,
       CASE WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\d[T ][\d:.]+') THEN try_cast(ts AS TIMESTAMP) AT TIME ZONE 'UTC'
            WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)') THEN try_cast(ts AS TIMESTAMPTZ)
       END AS event_time
FROM objects
