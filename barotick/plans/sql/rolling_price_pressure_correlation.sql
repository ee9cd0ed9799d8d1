-- needs: price_pressure_pairs
SELECT market_id, location_id, window_ts, count(*) OVER trail AS pair_count,
       CASE WHEN count(*) OVER trail >= 10
             AND max(avg_yes_price) OVER trail - min(avg_yes_price) OVER trail >= 1e-9
             AND max(avg_pressure) OVER trail - min(avg_pressure) OVER trail >= 1e-9
            THEN corr(avg_yes_price, avg_pressure) OVER trail END AS correlation
FROM price_pressure_pairs
WINDOW trail AS (PARTITION BY market_id, location_id ORDER BY window_ts RANGE 86399 PRECEDING)
