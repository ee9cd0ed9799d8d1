"""Market calibration: score each market's prices against its settlement outcome."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by, struct

from barotick.catalog import job
from barotick.functions.stats import NOISE
from barotick.operators.enrich import filter_not_null, usable_ticks
from barotick.operators.joins import size_aware_join
from barotick.operators.series import (
    PAIR_KEY,
    by_window,
    price_windows,
    weather_windows,
)
from barotick.plans.lead_lag import best_lags, lag_correlations
from barotick.sources.landing import Landing
from barotick.sources.scratch import materialize

log = logging.getLogger(__name__)


def get_settled_markets(settlements: DataFrame) -> DataFrame:
    """Return each market's latest settlement record, if it has a settlement time and a YES or NO outcome."""
    latest_record = max_by(
        struct("settled_at", "outcome"), struct("recorded_at", "settlement_id")
    )
    latest_settlements = (
        settlements.groupBy("market_id")
        .agg(latest_record.alias("notice"))
        .select("market_id", "notice.*")
    )
    return filter_not_null(latest_settlements, "settled_at").where(
        col("outcome").isin("YES", "NO")
    )


def compute_forecast_scores(ticks: DataFrame, settled_markets: DataFrame) -> DataFrame:
    """Compute the Brier score and summary statistics of each market's 30-minute prices before settlement."""
    joined = size_aware_join(
        usable_ticks(ticks).where(col("yes_price").between(0, 1)),
        settled_markets,
        ["market_id"],
    )
    grouped = by_window(
        joined.where(col("event_time") < col("settled_at")), *settled_markets.columns
    )
    binary_outcome = (col("outcome") == "YES").cast("int")
    return (
        grouped.agg(avg("yes_price").alias("price"))
        .groupBy(*settled_markets.columns)
        .agg(
            count("*").alias("window_count"),
            avg("price").alias("mean_price"),
            max_by("price", "window_ts").alias("final_price"),
            avg((col("price") - binary_outcome) ** 2).alias("brier_score"),
        )
    )


def select_most_correlated_locations(lags: DataFrame) -> DataFrame:
    """Select each market's ``best_lags`` row with the highest absolute correlation.

    Ties are broken by the lowest ``location_id``.
    """
    abs_correlation = F.abs("correlation")
    return (
        lags.withColumn(
            "strongest", F.max(abs_correlation).over(Window.partitionBy("market_id"))
        )
        .where(col("strongest") - abs_correlation <= NOISE)
        .groupBy("market_id")
        .agg(F.min(struct("location_id", "lag_minutes", "verdict")).alias("place"))
        .select("market_id", "place.*")
    )


def aggregate_scores_by_verdict(calibration: DataFrame) -> DataFrame:
    """Return the market count and mean Brier score per verdict. Markets without a verdict are grouped under null."""
    agg_exprs = count("*").alias("markets"), avg("brier_score").alias(
        "mean_brier_score"
    )
    return calibration.groupBy("verdict").agg(*agg_exprs)


@job
def market_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether markets that lead the weather also predict their outcomes more accurately.

    Each settled market gets the Brier score of its 30-minute prices before settlement, where 0 is perfect, and its
    lead or lag against the most strongly correlated of its associated locations. The mean score per verdict is
    logged.
    """
    landing = Landing(spark, data_dir)
    market_locations = landing.read("market_locations").select(*PAIR_KEY)
    lags = best_lags(
        lag_correlations(
            price_windows(landing.ticks),
            weather_windows(landing.readings),
            only=market_locations,
        )
    )
    scores = compute_forecast_scores(
        landing.ticks, get_settled_markets(landing.read("market_settlements"))
    )
    calibration = materialize(
        scores.join(select_most_correlated_locations(lags), "market_id", "left")
    )
    for summary in aggregate_scores_by_verdict(calibration).collect():
        log.info("%s: %d markets, mean Brier score %.4f", *summary)
    return calibration
