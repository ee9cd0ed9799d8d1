"""Tests for the models using reference implementations, synthetic data with known effects and held-out data."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col, lit, posexplode

from barotick.catalog import build_standalone_sql
from barotick.models import move_probability, regimes, regression, robust
from barotick.operators.enrich import price_changes
from barotick.operators.series import price_pressure_pairs, weather_windows
from barotick.sources.lake import PRICE_SNAPSHOT, WEATHER_SNAPSHOT
from barotick.sources.landing import Landing
from tests.builders import START, at, create_df, readings, ticks, collect_tuples
from tests.compare import assert_same_rows, run_sql

DELTA = robust.HUBER_DELTA


def create_price_series(spark, **prices_by_market):
    """Build a price snapshot DataFrame, omitting windows whose price is NaN."""
    rows = [
        (1800 * window, market, float(price), 1)
        for market, prices in prices_by_market.items()
        for window, price in enumerate(prices)
        if not np.isnan(price)
    ]
    return create_df(spark, rows, PRICE_SNAPSHOT.schema)


def create_weather_series(spark, *measures):
    """Build one location's snapshot from pressure, wind speed, humidity and temperature; trailing measures are optional."""
    rows = [
        (1800 * window, "x", *map(float, values))
        for window, values in enumerate(zip(*measures))
    ]
    return create_df(spark, rows, WEATHER_SNAPSHOT.schema)


def fit_least_squares(target, *predictors):
    design_matrix = np.column_stack([np.ones(len(target)), *predictors])
    coefficients = np.linalg.lstsq(design_matrix, target)[0]
    return coefficients, np.sum((target - design_matrix @ coefficients) ** 2)


def huber_loss(residuals):
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= DELTA,
        abs_residuals**2 / 2,
        DELTA * (abs_residuals - DELTA / 2),
    ).sum(axis=-1)


def find_min_huber_loss(x, y):
    """Find the minimum Huber loss by coarse-to-fine grid search over slopes, solving for each intercept by bisection."""
    slope_low, slope_high = np.array([-100, 100]) * (np.ptp(y) + 1) / np.ptp(x)
    for _ in range(22):
        slopes = np.linspace(slope_low, slope_high, 41)
        detrended = y - slopes[:, None] * (x - x.mean())
        intercept_low = detrended.min(axis=1)
        intercept_high = detrended.max(axis=1)
        for _ in range(70):
            intercepts = (intercept_low + intercept_high) / 2
            too_low = (
                np.clip(detrended - intercepts[:, None], -DELTA, DELTA).sum(axis=1) > 0
            )
            intercept_low = np.where(too_low, intercepts, intercept_low)
            intercept_high = np.where(too_low, intercept_high, intercepts)
        losses = huber_loss(detrended - intercepts[:, None])
        slope_low, slope_high = slopes[
            np.clip(losses.argmin() + np.array([-1, 1]), 0, 40)
        ]
    return losses.min()


def test_regression_and_granger_match_reference_least_squares(spark):
    rng = np.random.default_rng(0)
    pressure = 1013 + rng.normal(size=60).cumsum()
    wind = rng.uniform(0, 20, 60)
    humidity = 70 + wind + rng.normal(size=60)
    price = 0.01 * np.roll(pressure, 1) + 0.001 * wind + rng.normal(0, 0.01, 60) - 9.6
    prices_df = create_price_series(spark, a=price, flat=[0.1] * 60, short=price[:19])
    input_dfs = prices_df, create_weather_series(spark, pressure, wind, humidity)

    coefficients, rss = fit_least_squares(price, pressure, wind, humidity)
    fits = {
        market: values
        for market, _, _, *values in collect_tuples(
            regression.fit_weather_regressions(*input_dfs)
        )
    }
    assert fits == {
        "a": pytest.approx([*coefficients, 1 - rss / fit_least_squares(price)[1]]),
        "flat": [None] * 5,
    }

    def approx_f_statistic(effect, cause):
        restricted_rss = fit_least_squares(effect[1:], effect[:-1])[1]
        unrestricted_rss = fit_least_squares(effect[1:], effect[:-1], cause[:-1])[1]
        return pytest.approx(
            (restricted_rss - unrestricted_rss) * (58 - 3) / unrestricted_rss
        )

    f_statistics = dict(
        collect_tuples(
            regression.run_granger_tests(*input_dfs).where("market_id = 'a'"),
            "cause",
            "f_statistic",
        )
    )
    diffs = np.diff(price), np.diff(pressure)
    assert f_statistics == {
        "pressure": approx_f_statistic(*diffs),
        "price": approx_f_statistic(*reversed(diffs)),
    }


def test_collinear_predictors_yield_null_coefficients(spark):
    pressure, wind, price = np.random.default_rng(1).normal(size=(3, 30))
    fits_df = regression.fit_weather_regressions(
        create_price_series(spark, a=price),
        create_weather_series(spark, pressure, wind, 2 * wind),
    )
    assert collect_tuples(fits_df) == [("a", "x", 30, *[None] * 5)]


def test_huber_fit_minimizes_loss_on_edge_cases():
    rng = np.random.default_rng(2)
    target_generators = [
        lambda x: np.full(len(x), 0.3),
        lambda x: 0.01 * x,
        lambda x: rng.choice([0.0, 1.0], len(x)),
        lambda x: rng.standard_cauchy(len(x)) * 1000,
        lambda x: np.where(x == x.max(), 1e6, 0.2 + rng.normal(0, 0.01, len(x))),
    ]
    xs = [
        1000 + np.append(rng.choice([0, 0.05, 3], size - 2), [0.1, 40])
        for size in (10, 11, 300)
        for _ in target_generators
    ]
    ys = [generate_target(x) for x, generate_target in zip(xs, target_generators * 3)]
    fits = robust.fit_huber_lines(
        np.concatenate(xs), np.concatenate(ys), np.array([len(x) for x in xs]), DELTA
    )
    for x, y, slope, intercept, loss in zip(xs, ys, *fits):
        assert loss == pytest.approx(huber_loss(y - slope * x - intercept), abs=1e-10)
        assert loss <= find_min_huber_loss(x, y) * 1.001 + 1e-9


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_robust_fits_cover_every_eligible_pair(spark, data_dirs, data):
    pairs_pdf = run_sql(
        build_standalone_sql("price_pressure_pairs"), data_dirs[data]
    ).to_pandas()
    eligible_pairs = {
        key: (group.avg_pressure.to_numpy(), group.avg_yes_price.to_numpy())
        for key, group in pairs_pdf.groupby(["market_id", "location_id"])
        if len(group) >= 10 and np.ptp(group.avg_pressure) >= 0.1
    }
    fits = collect_tuples(robust.robust_price_pressure_fit(spark, data_dirs[data]))
    assert sorted(fit[:2] for fit in fits) == sorted(eligible_pairs)
    for market, location, count, slope, intercept, loss in fits:
        x, y = eligible_pairs[market, location]
        assert (count, loss) == (
            len(x),
            pytest.approx(huber_loss(y - slope * x - intercept), abs=1e-10),
        )
        assert loss <= find_min_huber_loss(x, y) * 1.001 + 1e-9


def test_huber_fit_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(robust, "MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        robust.fit_huber_lines(
            np.arange(10.0), np.array([0.5] * 9 + [9.0]), np.array([10]), DELTA
        )


def assert_converged(result_pdf, regime_count):
    features = result_pdf[regimes.MEASURE_COLUMNS]
    z_scores = ((features - features.mean()) / features.std(ddof=0)).loc[
        :, features.max() - features.min() >= 1e-9
    ]
    centroids = z_scores.groupby(result_pdf.regime).mean()
    assert list(centroids.index) == list(range(regime_count))
    assert (
        result_pdf.groupby("regime")
        .avg_pressure.mean()
        .round(9)
        .is_monotonic_increasing
    )
    distances = np.linalg.norm(
        z_scores.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.allclose(
        result_pdf.distance, distances[np.arange(len(result_pdf)), result_pdf.regime]
    )
    assert np.mean(result_pdf.distance <= distances.min(axis=1) + 1e-9) >= 0.99


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_regime_clustering_converges_and_covers_all_complete_windows(
    spark, data_dirs, data
):
    result = regimes.weather_regime_clusters(spark, data_dirs[data]).toArrow()
    complete_windows = run_sql(
        build_standalone_sql("snapshot_weather_windows"), data_dirs[data]
    ).drop_null()
    assert_same_rows(result.select(complete_windows.column_names), complete_windows)
    assert_converged(result.to_pandas(), 4)


@pytest.mark.parametrize(
    "pressures, count",
    [
        ([1000] * 5, 1),
        ([1000, 990, 1000, 995], 3),
        ([1000] * 300 + [1000.001, 1000.002, 1000.003, 900], 4),
    ],
)
def test_regime_count_is_limited_by_distinct_points(spark, pressures, count):
    weather_df = create_weather_series(spark, pressures, *[[1.0] * len(pressures)] * 3)
    assert_converged(
        regimes.cluster_weather_regimes(weather_df).toArrow().to_pandas(), count
    )


def test_move_model_beats_baseline_on_held_out_windows_and_is_saved(
    spark, data_root, lake
):
    data_dir = str(data_root / "sf0.01")
    predictions = move_probability.move_probability_model(
        spark, data_dir, lake_root=lake.root
    ).toArrow()
    labels_sql = f"""
        WITH moves AS (SELECT (market_id, window_ts) FROM ({build_standalone_sql("price_moves")}))
        SELECT market_id, window_ts, (market_id, window_ts + 1800) IN (FROM moves) AS moved_next
        FROM ({build_standalone_sql("price_windows")})
        WHERE window_ts >= {START.timestamp()}"""
    assert_same_rows(
        predictions.drop_columns("probability"), run_sql(labels_sql, data_dir)
    )

    predictions_pdf = predictions.to_pandas()
    positive_count = predictions_pdf.moved_next.sum()
    negative_count = (~predictions_pdf.moved_next).sum()
    auc = (
        predictions_pdf.probability.rank()[predictions_pdf.moved_next].sum()
        - positive_count * (positive_count + 1) / 2
    ) / (positive_count * negative_count)
    assert auc >= 0.65
    assert predictions_pdf.probability.between(0, 1, inclusive="neither").all()

    [model_run] = lake.journal(move_probability.MODEL_RUNS).read().collect()
    assert model_run.area_under_roc == pytest.approx(auc, abs=0.005)
    assert model_run.brier_score < predictions_pdf.moved_next.var()
    assert LogisticRegressionModel.load(model_run.model_path).numFeatures > 0


def test_features_do_not_leak_future_data(spark, data_dirs):
    landing = Landing(spark, data_dirs["odd"])

    def build_features(predicate):
        changes_df = price_changes(landing.ticks.where(predicate))
        weather_df = weather_windows(landing.readings.where(predicate))
        train_df = move_probability.build_move_examples(changes_df, weather_df).where(
            col("window_ts") < START.timestamp()
        )
        return train_df.select(
            "market_id", "window_ts", posexplode("features")
        ).toArrow()

    assert_same_rows(
        build_features(lit(True)), build_features(col("event_time") < lit(START))
    )


@pytest.mark.parametrize("end_minute, low, high", [(59, 0.5, 0.5), (60, 1e-12, 0.01)])
def test_move_model_handles_empty_or_all_negative_training_set(
    spark, lake, end_minute, low, high
):
    flat_prices_df = price_changes(
        ticks(spark, *[("a", minute, 0.5) for minute in (0, 1, 60, 90)])
    )
    examples_df = move_probability.build_move_examples(
        flat_prices_df, weather_windows(readings(spark))
    )
    predictions = collect_tuples(
        move_probability.train_and_score(lake, examples_df, at(end_minute)),
        "probability",
    )
    assert [low <= probability <= high for (probability,) in predictions] == [
        True,
        True,
    ]
