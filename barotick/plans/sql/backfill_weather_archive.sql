WITH hours AS (
    SELECT *, unnest(local_times) AS local_time, generate_subscripts(local_times, 1) AS i FROM weather_archive
), timed AS (
    SELECT *, try_strptime(local_time, '%Y-%m-%dT%H:%M') - to_seconds(coalesce(utc_offset_seconds, 0)) AS utc,
           if(wind_unit = 'km/h', 3.6, 1)::DOUBLE AS wind_divisor
    FROM hours
    WHERE regexp_full_match(local_time, '\d{4}-\d\d-\d\dT\d\d:\d\d')
)
SELECT request_id, strftime(utc, '%Y-%m-%dT%H:%M:%S+00:00') AS ts, location_id,
       strftime(utc, '%Y-%m-%dT%H:%M:%SZ') AS forecast_time,
       wind_speed[i] / wind_divisor AS wind_speed, wind_gust[i] / wind_divisor AS wind_gust,
       wind_direction[i] AS wind_direction, pressure_sea_level[i] AS pressure_sea_level, humidity[i] AS humidity,
       NULL::INTEGER AS precipitation_probability, temperature[i] AS temperature, weather_code[i] AS weather_code,
       utc AT TIME ZONE 'UTC' AS event_time
FROM timed
WHERE utc IS NOT NULL
