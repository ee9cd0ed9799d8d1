-- The usable points of all price histories.
SELECT request_id, market_id, fetched_at, point.p AS yes_price, to_timestamp(point.t) AS event_time
FROM (SELECT *, unnest(price_points) AS point FROM price_history)
WHERE point.p IS NOT NULL AND point.t BETWEEN 0 AND 253402300799
