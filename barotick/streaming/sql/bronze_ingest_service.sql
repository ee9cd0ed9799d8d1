-- needs: decoded_payloads
SELECT feed, (event_time AT TIME ZONE 'UTC')::DATE AS event_date, count(*) AS row_count,
       count(DISTINCT if(feed = 'price', market_id, location_id)) AS series_count,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM decoded_payloads
WHERE feed <> 'history'
GROUP BY feed, event_date
