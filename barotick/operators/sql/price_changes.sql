-- Silver ticks in event-time order.
-- needs: event_order_pairs as paired, rounded_changes
SELECT * FROM rounded_changes
