"""Default job parameters. Each can be overridden per call or on the command line."""

from datetime import datetime, timezone

# Thresholds above which a price change counts as a move and a pressure change as a forecast change.
MOVE_THRESHOLD_PCT = 5.0
CHANGE_THRESHOLD_HPA = 1.0

# Allowed lateness for out-of-order rows in streaming queries.
LATENESS_SECONDS = 600

# The dashboard's initial market and location.
DASHBOARD_MARKET = "major_storm_landfall_season"
DASHBOARD_LOCATION = "port_avelin"

# Cutoffs for the initial load of incremental jobs and for the move model's training data.
LOAD_CUTOFF = datetime(2025, 9, 1, 0, 10, tzinfo=timezone.utc)
TRAINING_END = datetime(2025, 9, 1, tzinfo=timezone.utc)
