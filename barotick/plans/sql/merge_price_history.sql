-- needs: usable_ticks, history_ticks
SELECT market_id, event_time, yes_price, origin
FROM (
    SELECT market_id, event_time, yes_price, 'live' AS origin, ingested_at AS loaded_at FROM usable_ticks
    UNION ALL
    SELECT market_id, event_time, yes_price, 'history', fetched_at FROM history_ticks
)
QUALIFY row_number() OVER (
    PARTITION BY market_id, event_time ORDER BY origin = 'live' DESC, loaded_at DESC, yes_price DESC
) = 1
