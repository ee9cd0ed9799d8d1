"""Huber regression of price on pressure, for every market and location.

A series has at most one pair per calendar window, so it fits in a single row. The solver is vectorized over all
series in an Arrow batch, which avoids a Spark job per iteration.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    sort_array,
    struct,
)

from barotick.catalog import job
from barotick.functions.stats import span
from barotick.operators.series import PAIR_KEY, price_pressure_pairs
from barotick.plans.correlations import landed_series

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Residuals larger than this are penalized linearly instead of quadratically.
HUBER_DELTA = 0.02
MIN_PAIRS = 10
MIN_PRESSURE_SPAN = 0.1

# A fit has converged once its duality gap is within these tolerances.
RELATIVE_GAP = 2e-4
ABSOLUTE_GAP = 1e-10
MAX_ITERATIONS = 1000
# Enable line search after this many iterations, as the remaining series are converging slowly on a nearly flat loss.
PLAIN_ITERATIONS = 30
# Factors applied to the outlier weights in the candidate steps. A factor of 1 guarantees descent; smaller
# factors approach the Newton step, which converges much faster near the optimum.
OUTLIER_DAMPING = (1.0, 0.1, 1e-4)


def fit_robust_regressions(pairs: DataFrame, delta: float = HUBER_DELTA) -> DataFrame:
    """Fit a Huber regression for each market and location with enough ``pairs`` and a wide enough pressure range."""

    @arrow_udf("slope double, intercept double, loss double")
    def fit(series: pa.Array) -> pa.Array:
        x, y = (values.to_numpy() for values in series.flatten().flatten())
        results = fit_huber_lines(x, y, series.value_lengths().to_numpy(), delta)
        return pa.StructArray.from_arrays(results, ["slope", "intercept", "loss"])

    return (
        pairs.groupBy(*PAIR_KEY)
        .agg(
            count("*").alias("pair_count"),
            span("avg_pressure").alias("pressure_span"),
            sort_array(collect_list(struct("avg_pressure", "avg_yes_price"))).alias(
                "series"
            ),
        )
        .where(
            (col("pair_count") >= MIN_PAIRS)
            & (col("pressure_span") >= MIN_PRESSURE_SPAN)
        )
        .withColumn("line", fit("series"))
        .select(*PAIR_KEY, "pair_count", "line.*")
    )


def fit_huber_lines(
    x: np.ndarray, y: np.ndarray, sizes: np.ndarray, delta: float
) -> tuple[np.ndarray, ...]:
    """Return slopes, intercepts and losses for the series concatenated in ``x`` and ``y``, with lengths ``sizes``.

    The loss is recomputed from the final coefficients, because rounding error accumulates across iterations.
    """
    x_mean = _sum_segments(x, sizes) / sizes
    centered_intercept, slope = _minimize_huber_loss(
        x - np.repeat(x_mean, sizes), y, sizes, delta
    )
    intercept = centered_intercept - slope * x_mean
    residuals = y - np.repeat(slope, sizes) * x - np.repeat(intercept, sizes)
    return slope, intercept, _huber_losses(residuals, sizes, delta)


def _minimize_huber_loss(
    x: np.ndarray, y: np.ndarray, sizes: np.ndarray, delta: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve for intercepts and slopes on centered ``x``, starting from OLS and skipping series once they converge."""
    intercept = _sum_segments(y, sizes) / sizes
    slope = _sum_segments(x * y, sizes) / _sum_segments(x * x, sizes)
    residuals = y - np.repeat(intercept, sizes) - np.repeat(slope, sizes) * x
    active_indices = np.arange(len(sizes))
    for iteration in range(MAX_ITERATIONS):
        loss_threshold = (
            _dual_lower_bounds(x, residuals, sizes, delta) * (1 + RELATIVE_GAP)
            + ABSOLUTE_GAP
        )
        is_active = _huber_losses(residuals, sizes, delta) > loss_threshold
        if not is_active.any():
            return intercept, slope
        row_mask = np.repeat(is_active, sizes)
        x = x[row_mask]
        residuals = residuals[row_mask]
        sizes = sizes[is_active]
        active_indices = active_indices[is_active]
        steps = _best_steps(x, residuals, sizes, delta)
        intercept_step, slope_step = (
            steps
            if iteration < PLAIN_ITERATIONS
            else _line_search(steps, x, residuals, sizes, delta)
        )
        intercept[active_indices] += intercept_step
        slope[active_indices] += slope_step
        residuals = (
            residuals
            - np.repeat(intercept_step, sizes)
            - np.repeat(slope_step, sizes) * x
        )
    raise RuntimeError(
        f"{len(active_indices)} Huber lines did not settle in {MAX_ITERATIONS} iterations"
    )


def _sum_segments(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(sizes) - sizes)


def _huber_losses(residuals: np.ndarray, sizes: np.ndarray, delta: float) -> np.ndarray:
    clipped = np.clip(residuals, -delta, delta)
    return _sum_segments(clipped * (residuals - clipped / 2), sizes)


def _dual_lower_bounds(
    x: np.ndarray, residuals: np.ndarray, sizes: np.ndarray, delta: float
) -> np.ndarray:
    """Return a lower bound on each series' loss by evaluating the dual objective at a feasible point."""
    dual = np.clip(residuals, -delta, delta)
    dual -= np.repeat(_sum_segments(dual, sizes) / sizes, sizes)
    dual -= (
        np.repeat(_sum_segments(dual * x, sizes) / _sum_segments(x * x, sizes), sizes)
        * x
    )
    max_abs_dual = np.maximum.reduceat(np.abs(dual), np.cumsum(sizes) - sizes)
    dual *= np.repeat(delta / np.maximum(max_abs_dual, delta), sizes)
    return _sum_segments(dual * (residuals - dual / 2), sizes)


def _best_steps(
    x: np.ndarray, residuals: np.ndarray, sizes: np.ndarray, delta: float
) -> np.ndarray:
    """For each series, return the reweighted (intercept, slope) step that reduces its loss the most."""
    clipped = np.clip(residuals, -delta, delta)
    magnitude = np.maximum(np.abs(residuals), delta)
    steps, losses = [], []
    for damping in OUTLIER_DAMPING:
        weights = np.where(magnitude > delta, damping * delta / magnitude, 1.0)
        total_weight = _sum_segments(weights, sizes)
        weighted_x_mean = _sum_segments(weights * x, sizes) / total_weight
        x_centered = x - np.repeat(weighted_x_mean, sizes)
        slope_step = _sum_segments(clipped * x_centered, sizes) / _sum_segments(
            weights * x_centered * x_centered, sizes
        )
        intercept_step = (
            _sum_segments(clipped, sizes) / total_weight - slope_step * weighted_x_mean
        )
        steps.append((intercept_step, slope_step))
        losses.append(
            _huber_losses(
                residuals
                - np.repeat(intercept_step, sizes)
                - np.repeat(slope_step, sizes) * x,
                sizes,
                delta,
            )
        )
    return np.choose(np.argmin(losses, axis=0), np.array(steps))


def _line_search(
    steps: np.ndarray,
    x: np.ndarray,
    residuals: np.ndarray,
    sizes: np.ndarray,
    delta: float,
) -> np.ndarray:
    """Scale up each step until the loss stops decreasing, by bisection on the log2 of the scale factor."""
    direction = np.repeat(steps[0], sizes) + np.repeat(steps[1], sizes) * x
    low = np.zeros(len(sizes))
    high = np.full(len(sizes), 64.0)
    for _ in range(48):
        mid = (low + high) / 2
        is_decreasing = (
            _sum_segments(
                np.clip(residuals - np.repeat(2**mid, sizes) * direction, -delta, delta)
                * direction,
                sizes,
            )
            > 0
        )
        low = np.where(is_decreasing, mid, low)
        high = np.where(is_decreasing, high, mid)
    return steps * 2**low


@job
def robust_price_pressure_fit(
    spark: SparkSession, data_dir: str, delta: float = HUBER_DELTA
) -> DataFrame:
    """Fit a regression of price on pressure that is robust to outliers such as spikes and settlement prices.

    Returns the coefficients and Huber loss for each market and location with at least 10 pairs and a wide enough
    pressure range. Residuals larger than ``delta`` are penalized linearly.
    """
    return fit_robust_regressions(
        price_pressure_pairs(*landed_series(spark, data_dir)), delta
    )
