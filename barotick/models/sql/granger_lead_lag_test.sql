-- Both fits solved from covariances. y is the target, a its own previous step, b that of the cause.
-- needs: price_steps, pressure_steps
WITH samples AS (
    SELECT p.market_id, w.location_id, unnest(['pressure', 'price']) AS cause, unnest([p.step, w.step]) AS y,
           unnest([p0.step, w0.step]) AS a, unnest([w0.step, p0.step]) AS b
    FROM price_steps p
    JOIN price_steps p0 ON p0.market_id = p.market_id AND p0.window_ts = p.window_ts - 1800
    JOIN pressure_steps w ON w.window_ts = p.window_ts
    JOIN pressure_steps w0 ON w0.location_id = w.location_id AND w0.window_ts = w.window_ts - 1800
), moments AS (
    SELECT market_id, location_id, cause, count(*) AS sample_count,
           var_pop(y) AS yy, var_pop(a) AS aa, var_pop(b) AS bb,
           covar_pop(a, b) AS ab, covar_pop(y, a) AS ya, covar_pop(y, b) AS yb,
           least(max(y) - min(y), max(a) - min(a), max(b) - min(b)) AS least_span
    FROM samples
    GROUP BY market_id, location_id, cause
    HAVING count(*) >= 20
), residuals AS (
    SELECT *, yy - ya * ya / nullif(aa, 0) AS own_only, aa * bb - ab * ab AS det,
           yy - (ya * ya * bb - 2 * ya * yb * ab + yb * yb * aa) / nullif(det, 0) AS with_cause
    FROM moments
)
SELECT market_id, location_id, cause, sample_count,
       CASE WHEN least_span >= 1e-9 AND with_cause * det >= 1e-6 * yy * aa * bb
            THEN (own_only - with_cause) * (sample_count - 3) / with_cause END AS f_statistic
FROM residuals
