-- needs: usable_readings, decoded_payloads
WITH live AS (
    FROM usable_readings
    QUALIFY row_number() OVER (
        PARTITION BY location_id, event_time
        ORDER BY ingested_at DESC, wind_speed DESC NULLS LAST, wind_gust DESC NULLS LAST,
                 wind_direction DESC NULLS LAST, pressure_sea_level DESC NULLS LAST, humidity DESC NULLS LAST,
                 precipitation_probability DESC NULLS LAST, temperature DESC NULLS LAST, weather_code DESC NULLS LAST
    ) = 1
), history AS (
    FROM decoded_payloads
    WHERE feed = 'history' AND location_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, event_time ORDER BY message_id DESC) = 1
)
SELECT location_id, event_time,
       coalesce(l.wind_speed, h.wind_speed) AS wind_speed,
       coalesce(l.wind_gust, h.wind_gust) AS wind_gust,
       coalesce(l.wind_direction, h.wind_direction) AS wind_direction,
       coalesce(l.pressure_sea_level, h.pressure_sea_level) AS pressure_sea_level,
       coalesce(l.humidity, h.humidity) AS humidity,
       coalesce(l.precipitation_probability, h.precipitation_probability) AS precipitation_probability,
       coalesce(l.temperature, h.temperature) AS temperature,
       coalesce(l.weather_code, h.weather_code) AS weather_code,
       CASE WHEN h.message_id IS NULL THEN 'live' WHEN l.ingested_at IS NULL THEN 'backfill' ELSE 'both' END AS origin
FROM live l FULL JOIN history h USING (location_id, event_time)
