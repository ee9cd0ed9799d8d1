"""The price and weather window snapshots, and the small dashboard tables derived from them."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lag,
    lit,
    max_by,
    row_number,
    sequence,
    timestamp_seconds,
    xxhash64,
)

from barotick.catalog import job
from barotick.defaults import DASHBOARD_LOCATION, DASHBOARD_MARKET
from barotick.functions.stats import correlation
from barotick.operators.joins import join_on_window, fan_out_join
from barotick.operators.series import (
    PAIR_KEY,
    pressure_series,
    price_pressure_pairs,
    price_windows,
    weather_windows,
)
from barotick.plans.correlations import line_fits
from barotick.session import run_concurrently
from barotick.sources.lake import PRICE_SNAPSHOT, WEATHER_SNAPSHOT, Lake
from barotick.sources.landing import Landing

FIT_LINE_POINTS = 100
SCATTER_SAMPLE_SIZE = 1000


def export_snapshots(lake: Lake, ticks: DataFrame, readings: DataFrame) -> None:
    """Overwrite both snapshots with the series computed from the given bronze rows."""
    run_concurrently(
        lake.spark,
        lambda: lake.table(PRICE_SNAPSHOT).overwrite(price_windows(ticks)),
        lambda: lake.table(WEATHER_SNAPSHOT).overwrite(weather_windows(readings)),
    )


def read_snapshots(lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Read the price and weather window snapshots."""
    return lake.table(PRICE_SNAPSHOT).read(), lake.table(WEATHER_SNAPSHOT).read()


def latest_with_delta(
    series: DataFrame, key: str, value_col: str, metric: str
) -> DataFrame:
    """Return ``latest_<metric>``, its ``<metric>_delta`` from the previous window, and the time range per key."""
    return (
        series.withColumn(
            "delta",
            col(value_col)
            - lag(value_col).over(Window.partitionBy(key).orderBy("window_ts")),
        )
        .groupBy(key)
        .agg(
            max_by(value_col, "window_ts").alias(f"latest_{metric}"),
            max_by("delta", "window_ts").alias(f"{metric}_delta"),
            timestamp_seconds(F.min("window_ts")).alias("range_start"),
            timestamp_seconds(F.max("window_ts")).alias("range_end"),
        )
    )


def headline_figures(prices: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the latest values, deltas, correlation and time range for every market and location pair.

    The result is a cross join by design. Both sides are first aggregated to one row per series, then the
    markets are distributed across tasks and the locations are replicated to each task.
    """
    market_kpis = latest_with_delta(prices, "market_id", "avg_yes_price", "price")
    location_kpis = latest_with_delta(
        pressure_series(weather), "location_id", "avg_pressure", "pressure"
    )
    correlations = (
        price_pressure_pairs(prices, weather)
        .groupBy(*PAIR_KEY)
        .agg(correlation("avg_yes_price", "avg_pressure").alias("correlation"))
    )
    range_columns = ("range_start", "range_end")
    return (
        fan_out_join(
            market_kpis, location_kpis.drop(*range_columns), on=[], max_salts=math.inf
        )
        .join(correlations, list(PAIR_KEY), "left")
        .select(
            *PAIR_KEY,
            "latest_price",
            "price_delta",
            "latest_pressure",
            "pressure_delta",
            "correlation",
            *range_columns,
        )
    )


def _pressure_for_location(weather: DataFrame, location: str) -> DataFrame:
    return pressure_series(weather).where(col("location_id") == location)


def _point_columns() -> list[Column | str]:
    return [
        "window_ts",
        timestamp_seconds("window_ts").alias("window_start"),
        "avg_yes_price",
        "avg_pressure",
    ]


def chart_series(
    prices: DataFrame, weather: DataFrame, market: str, location: str
) -> DataFrame:
    """Full outer join one market's prices and one location's pressures by window, in time order."""
    joined = prices.where(col("market_id") == market).join(
        _pressure_for_location(weather, location), "window_ts", "full"
    )
    return joined.select(*_point_columns()).orderBy("window_ts")


def scatter_pairs(prices: DataFrame, weather: DataFrame, location: str) -> DataFrame:
    """Join every market's prices to one location's pressures by window."""
    return join_on_window(prices, _pressure_for_location(weather, location)).select(
        "market_id", *_point_columns()
    )


def fit_lines(pairs: DataFrame, num_points: int = FIT_LINE_POINTS) -> DataFrame:
    """Return evenly spaced points on each market's least-squares line, over the pressure range of its ``pairs``."""
    min_pressure = col("min_pressure")
    max_pressure = col("max_pressure")
    index = col("point_index")
    pressure = min_pressure + index * (max_pressure - min_pressure) / (num_points - 1)
    fitted_price = col("mean_price") + col("slope") * (pressure - col("mean_pressure"))
    return (
        line_fits(pairs, ["market_id"])
        .withColumn("point_index", explode(sequence(lit(0), lit(num_points - 1))))
        .select(
            "market_id",
            index,
            pressure.alias("pressure"),
            fitted_price.alias("fitted_price"),
        )
    )


def sample_pairs(
    prices: DataFrame,
    weather: DataFrame,
    size: int = SCATTER_SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return a simple random sample of ``size`` price and pressure pairs per location, with the total pair count.

    The pairs with the lowest hashes are selected, so the sample is independent of row order. Each location's pair
    count is derived from window counts and sets a hash threshold, so only about ``size`` rows reach the shuffle.
    """
    markets_per_window = prices.groupBy("window_ts").agg(count("*").alias("markets"))
    pressures = pressure_series(weather).join(markets_per_window, "window_ts")
    with_totals = pressures.withColumn(
        "pair_total", F.sum("markets").over(Window.partitionBy("location_id"))
    )

    # Oversample by ten standard deviations: the probability that too few pairs pass the filter is below 1e-20.
    oversample_size = size + 10 * math.sqrt(size) + 100
    window_spec = Window.partitionBy("location_id").orderBy(
        "draw", "market_id", "window_ts"
    )
    return (
        join_on_window(prices, with_totals.drop("markets"))
        .withColumn("draw", xxhash64(lit(seed), *PAIR_KEY, "window_ts") / 2.0**64 + 0.5)
        .where(col("draw") * col("pair_total") <= oversample_size)
        .withColumn("place", row_number().over(window_spec))
        .where(col("place") <= size)
        .select(
            "location_id",
            "market_id",
            "window_ts",
            "avg_yes_price",
            "avg_pressure",
            "pair_total",
        )
    )


def build_dashboard_tables(
    prices: DataFrame, weather: DataFrame, market: str, location: str
) -> dict[str, DataFrame]:
    """Build all dashboard tables for one market and location, keyed by table name."""
    prices = prices.where(col("market_id") == market)
    weather = weather.where(col("location_id") == location)
    pairs = scatter_pairs(prices, weather, location)
    return {
        "headline_figures": headline_figures(prices, weather),
        "chart_series": chart_series(prices, weather, market, location),
        "scatter_pairs": pairs,
        "fit_line": fit_lines(pairs),
    }


def _rebuild_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    landing = Landing(spark, data_dir)
    lake = Lake.scratch(spark)
    export_snapshots(lake, landing.ticks, landing.readings)
    return read_snapshots(lake)


@job
def snapshot_price_windows(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite the dashboard's price snapshot: mean price and tick count per market and 30-minute window.

    Means are unrounded and empty windows have no row. As in silver, each market's first tick is excluded.
    """
    snapshot = Lake.at(spark, lake_root).table(PRICE_SNAPSHOT)
    snapshot.overwrite(price_windows(Landing(spark, data_dir).ticks))
    return snapshot.read()


@job
def snapshot_weather_windows(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite the dashboard's weather snapshot: four unrounded means per location and 30-minute window.

    Pressure, wind speed, humidity and temperature are averaged independently, ignoring nulls.
    """
    snapshot = Lake.at(spark, lake_root).table(WEATHER_SNAPSHOT)
    snapshot.overwrite(weather_windows(Landing(spark, data_dir).readings))
    return snapshot.read()


@job
def dashboard_kpis(
    spark: SparkSession,
    data_dir: str,
    market: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Compute the dashboard KPIs for every market and location pair.

    The KPIs are the latest price and pressure with their deltas from the previous window, their correlation over
    shared windows, and the time range of the market's data. ``market`` and ``location`` are optional filters.
    """
    prices, weather = _rebuild_snapshots(spark, data_dir)
    return headline_figures(
        prices if market is None else prices.where(col("market_id") == market),
        weather if location is None else weather.where(col("location_id") == location),
    )


@job
def dashboard_chart_series(
    spark: SparkSession,
    data_dir: str,
    market: str = DASHBOARD_MARKET,
    location: str = DASHBOARD_LOCATION,
) -> DataFrame:
    """Return the time series chart points for one market and one location.

    There is a row for each window in which either has a value. Missing values stay null, so that gaps are visible.
    """
    return chart_series(*_rebuild_snapshots(spark, data_dir), market, location)


@job
def dashboard_scatter_pairs(
    spark: SparkSession, data_dir: str, location: str = DASHBOARD_LOCATION
) -> DataFrame:
    """Return the scatter plot points for one location.

    There is a row for each market and window that has both a price and that location's pressure.
    """
    return scatter_pairs(*_rebuild_snapshots(spark, data_dir), location)


@job
def dashboard_fit_line(
    spark: SparkSession, data_dir: str, location: str = DASHBOARD_LOCATION
) -> DataFrame:
    """Return the scatter plot's trend line for one location.

    Each market gets 100 evenly spaced points on its least-squares line, over the range of its paired pressures.
    A market has no line if those pressures are constant.
    """
    return fit_lines(scatter_pairs(*_rebuild_snapshots(spark, data_dir), location))


@job
def scatter_pairs_sample(
    spark: SparkSession, data_dir: str, size: int = SCATTER_SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Downsample the scatter plot without bias to a size that a browser can render.

    Returns a uniform sample of ``size`` price and pressure pairs per location, with the total pair count. The
    sample is deterministic for the same data and ``seed``.
    """
    return sample_pairs(*_rebuild_snapshots(spark, data_dir), size, seed)
