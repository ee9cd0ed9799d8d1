-- The moves among rounded_changes per market and direction. The mean is rounded in whole hundredths.
SELECT market_id, price_direction, count(*) AS move_count,
       ((2 * sum(hundredths) + count(*)) // (2 * count(*))) / 100 AS avg_abs_change_pct,
       max(hundredths) / 100 AS max_abs_change_pct,
       min(price)::VARCHAR::DOUBLE AS min_price_observed,
       max(price)::VARCHAR::DOUBLE AS max_price_observed
FROM (
    SELECT *, round(abs(price_change_pct) * 100)::HUGEINT AS hundredths,
           round(yes_price::VARCHAR::DECIMAL(38, 22), 4) AS price
    FROM rounded_changes
)
WHERE hundredths > 500
GROUP BY market_id, price_direction
