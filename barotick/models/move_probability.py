"""Logistic regression that predicts whether a market will make a significant move in the next half hour."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log1p,
    signum,
    try_divide,
    unix_seconds,
)

from barotick.catalog import job
from barotick.defaults import TRAINING_END
from barotick.functions.times import DAY_SECONDS, HOUR_SECONDS, WINDOW_SECONDS
from barotick.functions.weather import STANDARD_PRESSURE_HPA
from barotick.operators.enrich import is_move, price_changes
from barotick.operators.joins import join_on_window
from barotick.operators.series import (
    repartition_by_market,
    by_window,
    value_at_offset,
    weather_windows,
)
from barotick.session import run_concurrently
from barotick.sources.files import unique_name
from barotick.sources.journal import JournalSpec
from barotick.sources.lake import Lake
from barotick.sources.landing import Landing
from barotick.sources.scratch import materialize

log = logging.getLogger(__name__)

LOOKBACK_SECONDS = (3 * HOUR_SECONDS, DAY_SECONDS)
REGULARIZATION = 1e-3
MAX_ITERATIONS = 25
# Clip features before the log transform so that a single outlier cannot dominate the fit.
FEATURE_CAP = 1e4
MAX_LOG_ODDS = 20.0

MODEL_RUNS = JournalSpec(
    "models/move_probability_runs",
    "model_path string, training_end timestamp, example_count bigint, move_count bigint, brier_score double, "
    "area_under_roc double",
)


class EvaluationMetrics(NamedTuple):
    """Metrics for predicted probabilities. ``area_under_roc`` is None unless both classes are present."""

    example_count: int
    move_count: int
    brier_score: float | None
    area_under_roc: float | None


def _clipped_log1p(value: Column) -> Column:
    return log1p(least(greatest(value, lit(0.0)), lit(FEATURE_CAP)))


def aggregate_weather_extremes(weather: DataFrame) -> DataFrame:
    """Return the maximum wind speed, pressure deficit and absolute pressure change across locations per window."""
    pressure_change = F.abs(
        col("avg_pressure") - value_at_offset("location_id", "avg_pressure", -1)
    )
    return (
        weather.withColumn("step", pressure_change)
        .groupBy("window_ts")
        .agg(
            F.max("avg_wind_speed").alias("wind"),
            (STANDARD_PRESSURE_HPA - F.min("avg_pressure")).alias("pressure_deficit"),
            F.max("step").alias("pressure_step"),
        )
    )


def build_move_examples(changes: DataFrame, weather: DataFrame) -> DataFrame:
    """Build one example per market and window, with ``features`` as of the window end and a ``moved_next`` label."""
    abs_change_pct = least(coalesce(F.abs("price_change_pct"), lit(0.0)), lit(100.0))
    activity = by_window(changes, "market_id").agg(
        count("*").alias("ticks"),
        count_if(is_move()).alias("moves"),
        F.max(abs_change_pct).alias("largest_change"),
        F.max("yes_price").alias("price"),
    )
    weather_extremes = aggregate_weather_extremes(weather)
    market_window = Window.partitionBy("market_id").orderBy("window_ts")
    # The same absolute price change is a larger percentage change at a lower price.
    inverse_price = try_divide(lit(1.0), col("price"))
    features = [
        *map(col, ("ticks", "moves", "largest_change", *weather_extremes.columns[1:])),
        inverse_price,
    ]
    rolling_inputs = (signum("moves"), "largest_change", "ticks", "pressure_step")
    for seconds in LOOKBACK_SECONDS:
        features += [
            avg(value).over(market_window.rangeBetween(1 - seconds, 0))
            for value in rolling_inputs
        ]
    return join_on_window(
        repartition_by_market(activity), weather_extremes, how="left"
    ).select(
        "market_id",
        "window_ts",
        coalesce(value_at_offset("market_id", "moves", 1) > 0, lit(False)).alias(
            "moved_next"
        ),
        array(*map(_clipped_log1p, features)).alias("features"),
    )


def _label() -> Column:
    return col("moved_next").cast("double").alias("label")


def train(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit the model, or return None if there are no examples."""
    if examples.isEmpty():
        return None
    labelled = examples.select(array_to_vector("features").alias("features"), _label())
    return LogisticRegression(
        family="binomial", regParam=REGULARIZATION, maxIter=MAX_ITERATIONS
    ).fit(labelled)


def score(model: LogisticRegressionModel | None, examples: DataFrame) -> DataFrame:
    """Replace the features with a ``probability`` strictly between 0 and 1, or 0.5 if there is no model.

    The coefficients are inlined in a column expression to avoid shipping the model to the executors.
    """
    log_odds = lit(0.0)
    if model:
        terms = (
            col("features")[i] * weight
            for i, weight in enumerate(model.coefficients.toArray().tolist())
        )
        log_odds = least(
            greatest(sum(terms, model.intercept), lit(-MAX_LOG_ODDS)), lit(MAX_LOG_ODDS)
        )
    probability = 1 / (1 + exp(-log_odds))
    return examples.select(
        "market_id", "window_ts", "moved_next", probability.alias("probability")
    )


def evaluate(predictions: DataFrame) -> EvaluationMetrics:
    """Compute the example count, move count, Brier score and ROC AUC of the predictions."""
    labelled = predictions.select("*", _label())
    squared_error = (col("probability") - col("label")) ** 2
    example_count, move_count, brier_score = labelled.agg(
        count("*"), count_if("moved_next"), avg(squared_error)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    roc_auc = evaluator.evaluate(labelled) if 0 < move_count < example_count else None
    return EvaluationMetrics(example_count, move_count, brier_score, roc_auc)


def train_and_score(
    lake: Lake, examples: DataFrame, training_end: datetime
) -> DataFrame:
    """Train on the outcomes known at ``training_end``, and score the windows that start at or after it.

    The model is saved to the lake and recorded in the runs table with its holdout metrics.
    """
    examples = materialize(examples)
    cutoff_ts = unix_seconds(lit(training_end))
    model = train(examples.where(col("window_ts") + 2 * WINDOW_SECONDS <= cutoff_ts))
    predictions = score(model, examples.where(col("window_ts") >= cutoff_ts))

    path = lake.path(f"models/move_probability/{unique_name()}") if model else None
    metrics, _ = run_concurrently(
        lake.spark, lambda: evaluate(predictions), lambda: model and model.save(path)
    )
    run = {"model_path": path, "training_end": training_end, **metrics._asdict()}
    single_row = lake.spark.range(1, numPartitions=1)
    lake.journal(MODEL_RUNS).append(
        single_row.withColumns({name: lit(value) for name, value in run.items()})
    )
    log.info("move model %s on held-out windows: %s", path, metrics)
    return predictions


@job
def move_probability_model(
    spark: SparkSession,
    data_dir: str,
    training_end: datetime = TRAINING_END,
    lake_root: str | None = None,
) -> DataFrame:
    """Predict whether each market will make a significant move in the next half hour.

    Trains a logistic regression on recent market activity and coastal weather up to ``training_end``, and saves it
    with its holdout metrics. Returns the holdout windows with their predicted probability and actual outcome.
    """
    landing = Landing(spark, data_dir)
    examples = build_move_examples(
        price_changes(landing.ticks), weather_windows(landing.readings)
    )
    return train_and_score(Lake.at(spark, lake_root), examples, training_end)
