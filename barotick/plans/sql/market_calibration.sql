-- needs: usable_ticks, lead_lag_best
WITH notices AS (
    FROM market_settlements
    QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY recorded_at DESC, settlement_id DESC) = 1
), odds AS (
    SELECT market_id, settled_at, outcome, window_ts, avg(yes_price) AS price
    FROM usable_ticks JOIN notices USING (market_id)
    WHERE outcome IN ('YES', 'NO') AND event_time < settled_at AND yes_price BETWEEN 0 AND 1
    GROUP BY ALL
), strongest AS (
    FROM lead_lag_best SEMI JOIN market_locations USING (market_id, location_id)
    QUALIFY max(abs(correlation)) OVER (PARTITION BY market_id) - abs(correlation) <= 1e-9
), places AS (
    FROM strongest QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY location_id) = 1
)
SELECT market_id, settled_at, outcome, count(*) AS window_count, avg(price) AS mean_price,
       arg_max(price, window_ts) AS final_price, avg((price - (outcome = 'YES')::INTEGER) ^ 2) AS brier_score,
       location_id, lag_minutes, verdict
FROM odds LEFT JOIN places USING (market_id)
GROUP BY ALL
