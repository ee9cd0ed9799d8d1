-- needs: price_polls, forecast_polls
SELECT feed, series_id, (polled_at AT TIME ZONE 'UTC')::DATE AS poll_date, count(*) AS poll_count,
       count(*) FILTER (http_status IS NULL) AS no_answer,
       count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (http_status >= 400 AND http_status <> 429) AS http_errors,
       count(*) FILTER (http_status < 400 AND NOT usable) AS bad_payloads,
       count(*) FILTER (http_status < 400 AND usable) AS accepted
FROM (
    SELECT 'weather' AS feed, location_id AS series_id, polled_at, http_status, usable FROM forecast_polls
    UNION ALL
    SELECT 'price', market_id, polled_at, http_status, yes_price IS NOT NULL FROM price_polls
)
GROUP BY ALL
