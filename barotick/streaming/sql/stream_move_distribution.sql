-- needs: arrival_order_pairs as paired, rounded_changes, move_distribution
SELECT * FROM move_distribution
