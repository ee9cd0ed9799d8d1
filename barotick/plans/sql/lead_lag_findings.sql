-- needs: lead_lag_best, lead_lag_verdict
SELECT location_id, count(*) AS market_count,
       count(*) FILTER (best.verdict = 'MARKET_LEADS') AS market_leads_by_correlation,
       count(*) FILTER (best.verdict = 'WEATHER_LEADS') AS weather_leads_by_correlation,
       count(*) FILTER (best.verdict = 'ALIGNED') AS aligned_by_correlation,
       count(*) FILTER (timed.verdict = 'MARKET_LEADS') AS market_leads_by_timing,
       count(*) FILTER (timed.verdict = 'WEATHER_LEADS') AS weather_leads_by_timing,
       count(*) FILTER (timed.verdict = 'ALIGNED') AS aligned_by_timing,
       count(*) FILTER (best.verdict = 'MARKET_LEADS' AND timed.verdict = 'MARKET_LEADS') AS market_leads_by_both,
       count(*) FILTER (best.verdict = 'WEATHER_LEADS' AND timed.verdict = 'WEATHER_LEADS') AS weather_leads_by_both,
       count(*) FILTER (best.verdict = 'ALIGNED' AND timed.verdict = 'ALIGNED') AS aligned_by_both,
       CASE sign(market_leads_by_both - weather_leads_by_both)
           WHEN 1 THEN 'MARKET_LEADS' WHEN -1 THEN 'WEATHER_LEADS' ELSE 'ALIGNED' END AS verdict
FROM lead_lag_best AS best
FULL JOIN lead_lag_verdict AS timed USING (market_id, location_id)
GROUP BY location_id
