"""Ordinary least squares (OLS) models for all market and location pairs.

Each model has a closed-form solution in means, standard deviations and correlations, so one aggregation fits them all.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from barotick.catalog import job
from barotick.functions.stats import correlation, correlation_determinant
from barotick.operators.enrich import filter_not_null
from barotick.operators.joins import join_on_window
from barotick.operators.series import (
    PAIR_KEY,
    compute_pressure_deltas,
    compute_price_deltas,
    value_at_offset,
)
from barotick.plans.correlations import landed_series

MIN_SAMPLES = 20
# Variables are treated as collinear when the determinant of their correlation matrix is below this value.
MIN_DETERMINANT = 1e-6

PRICE_COLUMN = "avg_yes_price"
COEFFICIENT_COLUMNS = {
    "avg_pressure": "pressure_coef",
    "avg_wind_speed": "wind_coef",
    "avg_humidity": "humidity_coef",
}


def _compute_moments(samples: DataFrame, variables: list[str]) -> DataFrame:
    """Compute means, standard deviations and pairwise correlations per market and location with enough samples."""
    moments = samples.groupBy(*PAIR_KEY).agg(
        count("*").alias("sample_count"),
        *[avg(name).alias(f"mean_{name}") for name in variables],
        *[stddev_pop(name).alias(f"deviation_{name}") for name in variables],
        *[
            correlation(a, b).alias(f"r_{a}_{b}")
            for a, b in combinations(sorted(variables), 2)
        ],
    )
    return moments.where(col("sample_count") >= MIN_SAMPLES)


def _corr_column(a: str, b: str) -> Column:
    return col(f"r_{min(a, b)}_{max(a, b)}")


def _nonsingular_determinant(a: str, b: str, c: str) -> Column:
    """Return the correlation determinant. Constant or collinear variables give null, which propagates downstream."""
    determinant = correlation_determinant(
        _corr_column(a, b), _corr_column(a, c), _corr_column(b, c)
    )
    return when(determinant >= MIN_DETERMINANT, determinant)


def fit_weather_regressions(prices: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit an OLS regression of price on pressure, wind speed and humidity, with unstandardized coefficients."""
    features = list(COEFFICIENT_COLUMNS)
    samples = join_on_window(
        prices,
        filter_not_null(weather, *features).select(
            "window_ts", "location_id", *features
        ),
    )

    def standardized_coefficient(feature: str) -> Column:
        """Multiply the feature's row of the inverse correlation matrix (via cofactors) by the price correlations."""
        a, b = (name for name in features if name != feature)
        numerator = (
            _corr_column(feature, PRICE_COLUMN) * (1 - _corr_column(a, b) ** 2)
            + _corr_column(a, PRICE_COLUMN)
            * (_corr_column(feature, b) * _corr_column(a, b) - _corr_column(feature, a))
            + _corr_column(b, PRICE_COLUMN)
            * (_corr_column(feature, a) * _corr_column(a, b) - _corr_column(feature, b))
        )
        return numerator / col("determinant")

    coefficients = {
        coefficient: try_divide(
            col(f"weight_{name}") * col(f"deviation_{PRICE_COLUMN}"),
            col(f"deviation_{name}"),
        )
        for name, coefficient in COEFFICIENT_COLUMNS.items()
    }
    intercept = col(f"mean_{PRICE_COLUMN}") - sum(
        col(COEFFICIENT_COLUMNS[name]) * col(f"mean_{name}") for name in features
    )
    r_squared = sum(
        col(f"weight_{name}") * _corr_column(name, PRICE_COLUMN) for name in features
    )
    return (
        _compute_moments(samples, [*features, PRICE_COLUMN])
        .withColumn("determinant", _nonsingular_determinant(*features))
        .withColumns(
            {f"weight_{name}": standardized_coefficient(name) for name in features}
        )
        .withColumns(coefficients)
        .select(
            *PAIR_KEY,
            "sample_count",
            intercept.alias("intercept"),
            *coefficients,
            r_squared.alias("r_squared"),
        )
    )


def run_granger_tests(prices: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the lag-1 Granger causality F statistic on price and pressure deltas, with each as the ``cause``."""

    def with_lag(deltas: DataFrame, key: str, series: str) -> DataFrame:
        return filter_not_null(
            deltas.withColumn(
                f"{series}_past", value_at_offset(key, f"{series}_step", -1)
            ),
            f"{series}_past",
        )

    def granger_test(cause: str, effect: str) -> Column:
        # (restricted RSS - unrestricted RSS) / unrestricted RSS, expressed through the partial correlation.
        target = f"{effect}_step"
        effect_lag = f"{effect}_past"
        cause_lag = f"{cause}_past"
        rss_gain = (
            _corr_column(target, cause_lag)
            - _corr_column(target, effect_lag) * _corr_column(effect_lag, cause_lag)
        ) ** 2 / _nonsingular_determinant(target, effect_lag, cause_lag)
        sample_count = col("sample_count")
        return struct(
            lit(cause).alias("cause"),
            sample_count,
            (rss_gain * (sample_count - 3)).alias("f_statistic"),
        )

    samples = join_on_window(
        with_lag(compute_price_deltas(prices), "market_id", "price"),
        with_lag(compute_pressure_deltas(weather), "location_id", "pressure"),
    )
    moments = _compute_moments(
        samples, ["price_step", "price_past", "pressure_step", "pressure_past"]
    )
    return moments.select(
        *PAIR_KEY,
        inline(
            array(granger_test("pressure", "price"), granger_test("price", "pressure"))
        ),
    )


@job
def price_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each market's price on pressure, wind speed and humidity, per location.

    A fit requires at least 20 windows. Its estimates are null if a variable is constant or the features are
    collinear.
    """
    return fit_weather_regressions(*landed_series(spark, data_dir))


@job
def granger_lead_lag_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for Granger causality between price and pressure in both directions.

    For each market and location with at least 20 samples, a large ``f_statistic`` means that the lagged delta of the
    ``cause`` improves on predicting the other series from its own lagged delta alone.
    """
    return run_granger_tests(*landed_series(spark, data_dir))
