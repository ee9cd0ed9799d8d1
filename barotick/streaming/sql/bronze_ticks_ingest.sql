-- needs: decoded_payloads
SELECT message_id, ts, market_id, token_id, yes_price, event_time FROM decoded_payloads WHERE feed = 'price'
