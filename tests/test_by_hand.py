"""Tests for reports and analyses on small inputs with hand-calculated expected results."""

import json
import random

import pytest

from barotick.operators.endpoints import aggregate_partial_endpoints
from barotick.operators.enrich import price_changes, price_moves
from barotick.operators.series import price_windows, weather_windows
from barotick.plans import calibration, forecasts, gold, moves, quality, trading
from barotick.sources.landing import SCHEMAS
from tests.builders import START, at, create_df, readings, ticks, collect_tuples

START_DATE = START.date()


def pressures(spark, location, pressure_by_minute):
    return readings(
        spark,
        *[
            (location, minute, {"pressure_sea_level": value})
            for minute, value in pressure_by_minute.items()
        ],
    )


def test_endpoints_are_exact_for_any_price_and_time(spark):
    rng = random.Random(1)
    prices = [0.0, 0.1, 0.1 + 0.2, 0.3, 1e-7, 2.0, 2.000001, -0.5, 1e300]
    minutes = [-1e9, -1, 0, 0, 1 / 60e6, 4e9]
    rows = [
        (str(rng.randrange(200)), rng.choice(minutes), rng.choice(prices))
        for _ in range(800)
    ]
    actual = collect_tuples(
        aggregate_partial_endpoints(ticks(spark, *rows), ["market_id"])
    )
    for market in {market for market, *_ in rows}:
        market_ticks = [
            (at(minute), price) for name, minute, price in rows if name == market
        ]
        endpoints = [
            tuple(endpoint.values())
            for name, *pair in actual
            if name == market
            for endpoint in pair
        ]
        assert (min(endpoints), max(endpoints)) == (
            min(market_ticks),
            max(market_ticks),
        )


def test_reconciliation_reports_missing_gold_window_as_unexplained(spark):
    minutes = [0, 1, 2, 30, 31, 32, 60]
    prices_df = ticks(
        spark,
        *[("a", minute, 0.5) for minute in minutes],
        ("a", 3, None),
        (None, 3, 0.5),
        ("a", None, 0.5),
    )
    weather_df = readings(spark, ("x", 0, {}), ("y", 0, {}), ("x", 30, {}))
    signals_df = gold.market_weather_signals(price_changes(prices_df), weather_df)
    null_date_row = (None, 1, 1, 0, 0, 0, 0)
    assert set(
        collect_tuples(quality.reconcile_tick_counts(prices_df, weather_df, signals_df))
    ) == {null_date_row, (START_DATE, 9, 2, 1, 1, 5, 0)}
    incomplete_df = signals_df.where(signals_df.window_ts == START.timestamp())
    assert set(
        collect_tuples(
            quality.reconcile_tick_counts(prices_df, weather_df, incomplete_df)
        )
    ) == {null_date_row, (START_DATE, 9, 2, 1, 1, 2, 3)}


def test_move_evaluation_requires_later_quote_within_data_range(spark):
    prices_df = ticks(
        spark,
        *[
            ("halved", 0, 0.5),
            ("halved", 1, 0.53125),
            ("halved", 31, 0.515625),
            ("halved", 32, 0.5),
        ],
        *[("last tick", 0, 0.25), ("last tick", 1, 0.5)],
        *[("too recent", 0, 0.25), ("too recent", 10, 0.5), ("too recent", 20, 0.5)],
    )
    result_df = moves.with_later_price(price_moves(prices_df), prices_df)
    assert sorted(
        collect_tuples(
            result_df, "market_id", "later_time", "later_price", "retained_share"
        )
    ) == [
        ("halved", at(31), 0.515625, 0.5),
        ("last tick", None, None, None),
        ("too recent", None, None, None),
    ]


def test_move_is_hit_when_pressure_changes_in_opposite_direction(spark):
    prices_df = ticks(
        spark,
        ("a", 0, 0.1),
        ("a", 1, 0.2),
        ("a", 2, 0.1),
        ("a", 30, 0.2),
        ("a", 31, 0.3),
        ("a", 60, 0.4),
    )
    weather_df = weather_windows(
        pressures(
            spark, "x", {0: 1000.0, 30: 1000.0, 60: 1000.0, 180: 990.0, 210: 1000.0}
        )
    )
    result_df = moves.hit_rates(price_moves(prices_df), weather_df)
    assert sorted(collect_tuples(result_df)) == [
        ("a", "x", "DOWN", 1, 0, 0.0),
        ("a", "x", "UP", 3, 1, pytest.approx(1 / 3)),
    ]


def test_prices_are_time_weighted_and_expire_after_one_hour(spark):
    prices_df = ticks(
        spark, ("a", 0, 0.125), ("a", 0, 0.25), ("a", 20, 1.0), ("a", 200, 0.5)
    )
    result_df = trading.time_weighted_prices(prices_df).orderBy("window_ts")
    assert collect_tuples(result_df, "covered_seconds", "weighted_price") == [
        (1800, 0.5),
        (1800, 1.0),
        (1200, 1.0),
    ]


def test_flatline_run_ends_at_gap_or_value_change(spark):
    price_by_minute = {
        0: 0.5,
        5: 0.5,
        30: 0.5,
        60: 0.5,
        120: 0.5,
        150: 0.5,
        180: 0.5,
        185: 0.6,
        210: 0.5,
    }
    events_df = quality.union_feed_events(
        ticks(spark, *[("a", *tick) for tick in price_by_minute.items()]),
        readings(spark),
    )
    assert collect_tuples(quality.find_flatline_runs(events_df, min_windows=3)) == [
        ("price", "a", 0.5, at(0), at(90), 3, 4)
    ]


def test_forecast_revisions_compare_overlapping_minutes(spark):
    def make_poll(response_id, minute, *entries, status=200):
        minutely = [
            {"time": time, "values": {"pressureSeaLevel": value}}
            for time, value in entries
        ]
        return (
            response_id,
            at(minute),
            "x",
            status,
            json.dumps({"timelines": {"minutely": minutely}}),
        )

    minute_10, minute_11, minute_12 = (
        at(minute).isoformat() for minute in (10, 11, 12)
    )
    polls = [
        make_poll(1, 0, (minute_10, 1000), (minute_11, 1000), (minute_12, "1000")),
        make_poll(2, 3, (minute_10, 900), status=500),
        make_poll(3, 5, (minute_10, 900)),
        make_poll(
            4,
            5,
            (minute_10, 900),
            ("2025-09-01T01:10:59+01:00", 1001),
            (minute_11, 997),
            (minute_12, 990),
        ),
        make_poll(5, 5, ("soon", 900)),
    ]
    assert sorted(
        collect_tuples(
            forecasts.compute_forecast_revisions(
                create_df(spark, polls, SCHEMAS["forecast_polls"])
            )
        )
    ) == [
        (1, "x", at(0), None, 0, None, None, None),
        (4, "x", at(5), at(0), 2, -1.0, 2.0, 3.0),
    ]


def test_scores_use_latest_notice_and_pre_settlement_prices(spark):
    notice_rows = [(2, at(0), "a", at(9), "NO"), (1, at(1), "a", at(60), "YES")]
    notices_df = create_df(spark, notice_rows, SCHEMAS["market_settlements"])
    prices_df = ticks(
        spark,
        ("a", 0, 0.25),
        ("a", 1, 0.75),
        ("a", 30, 1.0),
        ("a", 31, 1.5),
        ("a", 60, 0.0),
    )
    scores_df = calibration.compute_forecast_scores(
        prices_df, calibration.get_settled_markets(notices_df)
    )
    assert collect_tuples(scores_df) == [("a", at(60), "YES", 2, 0.75, 1.0, 0.125)]
