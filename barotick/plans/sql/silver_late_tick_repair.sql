-- needs: pairs_before_and_after_cutoff as paired, rounded_changes
SELECT event_time, market_id, yes_price, prev_price, price_change, price_change_pct, price_direction,
       CASE WHEN early_prev_price IS NULL THEN 'inserted'
            WHEN early_prev_price <> prev_price THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM rounded_changes
