-- Each tick with the microseconds by which it lags its market's ticks from earlier commits.
-- needs: usable_ticks
SELECT *, coalesce(max(epoch_us(event_time)) OVER earlier - epoch_us(event_time), 0) AS lateness
FROM usable_ticks
WINDOW earlier AS (
    PARTITION BY market_id ORDER BY epoch_us(ingested_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
