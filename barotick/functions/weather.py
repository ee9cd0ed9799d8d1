"""Column expressions for wind severity and pressure anomaly."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from barotick.functions.numbers import round_half_away

# Minimum wind speed (m/s) for each class above calm, and standard atmospheric pressure (hPa).
WIND_CLASSES = {"MODERATE": 7, "GALE": 17, "HURRICANE": 33}
CALM = "CALM"
STANDARD_PRESSURE_HPA = 1013.25


def classify(value: Column, lower_bounds: Mapping[str, float], default: str) -> Column:
    """Return the label with the highest lower bound at or below ``value``, or ``default`` if there is none."""
    label = lit(default)
    for name in sorted(lower_bounds, key=lower_bounds.get):
        label = when(value >= lower_bounds[name], name).otherwise(label)
    return label


def wind_severity(speed: Column) -> Column:
    """Classify a wind speed by severity. A null speed is treated as calm."""
    return classify(speed, WIND_CLASSES, CALM)


def pressure_anomaly(
    pressure: Column, baseline: float = STANDARD_PRESSURE_HPA
) -> Column:
    """Return ``pressure`` minus ``baseline``, rounded to 2 decimal places."""
    return round_half_away(pressure - baseline, 2)
