-- Changes of more than 5 percent.
-- needs: price_changes
SELECT *, abs(price_change_pct) AS abs_change_pct FROM price_changes WHERE price_change_pct NOT BETWEEN -5 AND 5
