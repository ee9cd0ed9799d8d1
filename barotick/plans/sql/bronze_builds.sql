-- The bronze rows of two builds: 'all' of them, and the 'early' ones that arrived before the cutoff.
SELECT *, unnest(if(ingested_at < TIMESTAMPTZ '2025-09-01 00:10:00+00', ['all', 'early'], ['all'])) AS build
FROM (FROM market_ticks UNION ALL BY NAME FROM weather_readings)
