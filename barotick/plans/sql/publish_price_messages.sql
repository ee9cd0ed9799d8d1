-- needs: price_polls
SELECT response_id, ts, market_id, token_id, yes_price
FROM price_polls JOIN markets USING (market_id)
WHERE http_status < 400 AND yes_price IS NOT NULL
