-- needs: decoded_payloads
SELECT feed, message_id, received_at,
       CASE WHEN body IS NULL THEN 'not_object'
            WHEN if(feed = 'price', market_id, location_id) IS NULL THEN 'no_id'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN feed = 'price' AND yes_price IS NULL THEN 'no_value'
            WHEN feed = 'weather' AND coalesce(wind_speed, wind_gust, wind_direction, pressure_sea_level, humidity,
                                               precipitation_probability, temperature, weather_code) IS NULL
                THEN 'no_value'
            WHEN feed = 'price' AND yes_price NOT BETWEEN 0 AND 1 THEN 'price_range' END AS reason,
       payload
FROM decoded_payloads
WHERE feed <> 'history' AND reason IS NOT NULL
