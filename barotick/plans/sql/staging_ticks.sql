-- needs: silver_price_changes
SELECT * FROM silver_price_changes
