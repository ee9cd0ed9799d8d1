-- needs: price_steps, pressure_steps
SELECT market_id, location_id, shift::INTEGER AS lag_windows, count(*) AS pair_count,
       CASE WHEN count(*) >= 10 AND least(max(p.step) - min(p.step), max(w.step) - min(w.step)) >= 1e-9
            THEN corr(p.step, w.step) END AS correlation
FROM (FROM price_steps, range(-6, 7) shifts (shift)) p
JOIN pressure_steps w ON w.window_ts = p.window_ts + shift * 1800
GROUP BY market_id, location_id, shift
