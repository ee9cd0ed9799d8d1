-- needs: history_ticks
SELECT request_id, strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S+00:00') AS ts,
       market_id, token_id, yes_price, event_time
FROM history_ticks LEFT JOIN markets USING (market_id)
