"""Decimal rounding and incremental means computed from partial aggregates."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, signum, try_divide, when

# Below this scaled value, a rounding midpoint has at most 15 digits, so it round-trips through a double.
_MAX_EXACT_SCALED_VALUE = 1e14
_DECIMAL_TYPE = "decimal(38, 21)"


def round_half_away(value: Column, digits: int) -> Column:
    """Round a double's shortest decimal representation half away from zero, e.g. 1.005 to 1.01.

    Matches ``F.round`` without converting every double to a BigDecimal through a string: the shortest
    representation reaches a decimal midpoint exactly when the value reaches the double nearest that midpoint.
    """
    scale = 10.0**digits
    magnitude = F.abs(value)
    scaled_floor = floor(magnitude * scale)
    rounded = (
        (scaled_floor + (magnitude >= (scaled_floor + 0.5) / scale).cast("int"))
        * signum(value).cast("int")
        / scale
    )
    return when(magnitude < _MAX_EXACT_SCALED_VALUE / scale, rounded).otherwise(
        F.round(value, digits)
    )


def percent_change(value: Column, base: Column) -> Column:
    """Return the unrounded percent change from ``base`` to ``value``, or null if ``base`` is 0."""
    return try_divide(value - base, base) * 100


def label_sign(value: Column, positive: str, negative: str, zero: str) -> Column:
    """Map the sign of ``value`` to a label."""
    return when(value > 0, positive).when(value < 0, negative).otherwise(zero)


@dataclass(frozen=True)
class IncrementalMean:
    """The mean of ``column``, stored as three partial aggregates that support adding and retracting rows.

    If ``digits`` is set, values are summed as decimals, so the rounded mean is exact and independent
    of row order. Extreme outliers are summed separately as doubles, so they cannot overflow the
    decimal or cause precision loss in the other values before they are retracted.
    """

    column: str
    digits: int | None = None

    @property
    def names(self) -> tuple[str, str, str]:
        """Column names of the partial aggregates: regular sum, outlier sum and count."""
        return f"{self.column}_sum", f"{self.column}_outsized", f"{self.column}_count"

    @property
    def ddl(self) -> str:
        """DDL column definitions for the partial aggregates."""
        sum_col, outlier_col, count_col = self.names
        return f"{sum_col} {self._sum_type}, {outlier_col} double, {count_col} bigint"

    @property
    def count(self) -> Column:
        """Number of non-null values aggregated."""
        return col(self.names[2])

    def totals(self) -> list[Column]:
        """Return expressions that compute the partial aggregates from input rows."""
        return [
            F.sum(contribution).alias(name)
            for name, contribution in zip(self.names, self._parts(col(self.column)))
        ]

    def merged_totals(self) -> list[Column]:
        """Return expressions that merge partial aggregates."""
        return [F.sum(name).alias(name) for name in self.names]

    def without(self, value: Column) -> dict[str, Column]:
        """Return the partial aggregates with ``value`` retracted. A null value has no effect."""
        return {
            name: col(name) - contribution
            for name, contribution in zip(self.names, self._parts(value))
        }

    def value(self) -> Column:
        """Compute the mean from the partial aggregates, or null if there are no values."""
        regular_sum, outlier_sum, count = map(col, self.names)
        approx_mean = try_divide(regular_sum + outlier_sum, count)
        if self.digits is None:
            return approx_mean
        exact_mean = F.round(try_divide(regular_sum, count), self.digits).cast("double")
        return when(outlier_sum == 0, exact_mean).otherwise(
            F.round(approx_mean, self.digits)
        )

    @property
    def _sum_type(self) -> str:
        return "double" if self.digits is None else _DECIMAL_TYPE

    def _parts(self, value: Column) -> tuple[Column, Column, Column]:
        value_or_zero = coalesce(value, lit(0))
        is_in_range = F.abs(value_or_zero.cast("double")) < (
            1e4 if self.digits is None else 1e10
        )
        return (
            when(is_in_range, value_or_zero).otherwise(0).cast(self._sum_type),
            when(is_in_range, 0.0).otherwise(value_or_zero),
            value.isNotNull().cast("bigint"),
        )
