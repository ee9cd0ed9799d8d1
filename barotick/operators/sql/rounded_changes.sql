-- Change, percent change and direction of `paired`: ticks with their prev_price, in whichever order.
-- Rounding goes through the decimal text of the double.
SELECT *,
       round((yes_price - prev_price)::VARCHAR::DECIMAL(38, 22), 4)::VARCHAR::DOUBLE AS price_change,
       round(((yes_price - prev_price) / nullif(prev_price, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE
           AS price_change_pct,
       CASE sign(price_change) WHEN 1 THEN 'UP' WHEN -1 THEN 'DOWN' ELSE 'FLAT' END AS price_direction
FROM paired
WHERE prev_price IS NOT NULL
