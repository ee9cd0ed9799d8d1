-- needs: forecast_polls
SELECT response_id, ts, location_id, entry ->> 'time' AS forecast_time,
       try_cast(concat(entry -> '$.values.windSpeed') AS DOUBLE) AS wind_speed,
       try_cast(concat(entry -> '$.values.windGust') AS DOUBLE) AS wind_gust,
       try_cast(concat(entry -> '$.values.windDirection') AS DOUBLE) AS wind_direction,
       try_cast(concat(entry -> '$.values.pressureSeaLevel') AS DOUBLE) AS pressure_sea_level,
       try_cast(concat(entry -> '$.values.humidity') AS DOUBLE) AS humidity,
       try_cast(concat(entry -> '$.values.precipitationProbability') AS DOUBLE) AS precipitation_probability,
       try_cast(concat(entry -> '$.values.temperature') AS DOUBLE) AS temperature,
       try_cast(concat(entry -> '$.values.weatherCode') AS DOUBLE) AS weather_code
FROM forecast_polls
WHERE http_status < 400 AND usable
