-- needs: price_changes, move_distribution
SELECT * FROM move_distribution
