-- needs: move_change_delays
SELECT * FROM move_change_delays WHERE abs(delay_seconds) <= 1800
