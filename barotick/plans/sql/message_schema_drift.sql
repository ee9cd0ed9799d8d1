-- needs: decoded_payloads
SELECT feed, member.key AS json_key,
       CASE member.type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'decimal'
                        WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                        ELSE lower(member.type) END AS json_type,
       count(*) AS message_count, min(received_at) AS first_seen, max(received_at) AS last_seen,
       list_contains(if(feed = 'price',
                        ['ts', 'market_id', 'token_id', 'yes_price'],
                        ['ts', 'location_id', 'forecast_time', 'windSpeed', 'windGust', 'windDirection',
                         'pressureSeaLevel', 'humidity', 'precipitationProbability', 'temperature', 'weatherCode']),
                     member.key) AS in_schema
FROM decoded_payloads, json_each(body) member
WHERE feed <> 'history'
GROUP BY ALL
