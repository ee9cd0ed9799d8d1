-- needs: bronze_builds as inputs, rounded_signals
WITH compared AS (
    SELECT *, [avg_yes_price, tick_count, avg_wind_speed, avg_pressure, avg_humidity, avg_precip_prob] AS figures
    FROM rounded_signals
)
SELECT later.* EXCLUDE (build, figures),
       CASE WHEN early.build IS NULL THEN 'inserted'
            WHEN early.figures IS DISTINCT FROM later.figures THEN 'updated'
            ELSE 'kept' END AS refresh_action
FROM (FROM compared WHERE build = 'all') later
LEFT JOIN (FROM compared WHERE build = 'early') early USING (window_ts, market_id, location_id)
