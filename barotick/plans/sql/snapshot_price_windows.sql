-- needs: price_windows
SELECT * FROM price_windows
