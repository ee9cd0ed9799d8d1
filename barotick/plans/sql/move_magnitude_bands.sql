-- needs: price_moves
WITH banded AS (
    SELECT unnest([market_id, NULL]) AS market_id, price_direction,
           CASE WHEN abs_change_pct > 100 THEN 100 WHEN abs_change_pct > 50 THEN 50
                WHEN abs_change_pct > 20 THEN 20 WHEN abs_change_pct > 10 THEN 10 ELSE 5 END AS band_from
    FROM price_moves
)
SELECT market_id, price_direction, band_from, count(*) AS move_count,
       count(*) / sum(count(*)) OVER (PARTITION BY market_id) AS move_share
FROM banded
GROUP BY market_id, price_direction, band_from
