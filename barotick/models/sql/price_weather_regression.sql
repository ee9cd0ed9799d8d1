-- The normal equations, solved by Cramer's rule on covariances. a, b and c are the measures, y the price.
-- needs: price_pressure_pairs
WITH samples AS (
    SELECT market_id, location_id, avg_yes_price AS y, avg_pressure AS a, avg_wind_speed AS b, avg_humidity AS c
    FROM price_pressure_pairs
    WHERE avg_wind_speed IS NOT NULL AND avg_humidity IS NOT NULL
), moments AS (
    SELECT market_id, location_id, count(*) AS sample_count, avg(y) AS my, avg(a) AS ma, avg(b) AS mb, avg(c) AS mc,
           var_pop(y) AS yy, var_pop(a) AS aa, var_pop(b) AS bb, var_pop(c) AS cc,
           covar_pop(a, b) AS ab, covar_pop(a, c) AS ac, covar_pop(b, c) AS bc,
           covar_pop(y, a) AS ya, covar_pop(y, b) AS yb, covar_pop(y, c) AS yc,
           least(max(y) - min(y), max(a) - min(a), max(b) - min(b), max(c) - min(c)) AS least_span
    FROM samples
    GROUP BY market_id, location_id
    HAVING count(*) >= 20
), solved AS (
    SELECT *,
           aa * (bb * cc - bc * bc) - ab * (ab * cc - bc * ac) + ac * (ab * bc - bb * ac) AS volume,
           if(least_span >= 1e-9 AND volume >= 1e-6 * aa * bb * cc, volume, NULL) AS det,
           (ya * (bb * cc - bc * bc) - ab * (yb * cc - bc * yc) + ac * (yb * bc - bb * yc)) / det AS pressure_coef,
           (aa * (yb * cc - bc * yc) - ya * (ab * cc - bc * ac) + ac * (ab * yc - yb * ac)) / det AS wind_coef,
           (aa * (bb * yc - yb * bc) - ab * (ab * yc - yb * ac) + ya * (ab * bc - bb * ac)) / det AS humidity_coef
    FROM moments
)
SELECT market_id, location_id, sample_count,
       my - pressure_coef * ma - wind_coef * mb - humidity_coef * mc AS intercept,
       pressure_coef, wind_coef, humidity_coef,
       (pressure_coef * ya + wind_coef * yb + humidity_coef * yc) / yy AS r_squared
FROM solved
