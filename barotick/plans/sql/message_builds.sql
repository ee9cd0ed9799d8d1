-- The decoded messages of both topics as one build.
-- needs: decoded_payloads
SELECT 'all' AS build,
       * REPLACE (if(feed = 'price', market_id, NULL) AS market_id,
                  if(feed = 'weather', location_id, NULL) AS location_id)
FROM decoded_payloads
