-- Each price response with the price it gives, if any.
WITH quoted AS (
    SELECT *, try_cast(payload AS JSON) AS body,
           CASE WHEN json_exists(body, '$.mid_price') THEN body ->> '$.mid_price' ELSE body ->> '$.mid' END AS quote
    FROM price_responses
)
SELECT *,
       replace(strftime(polled_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS ts,
       CASE WHEN isfinite(try_cast(quote AS DOUBLE)) THEN try_cast(quote AS DOUBLE) END AS yes_price
FROM quoted
