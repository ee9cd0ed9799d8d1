"""Tests for timestamp, rounding, mean and weather column expressions."""

import math
import random
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, timestamp_seconds

from barotick.functions.numbers import IncrementalMean, round_half_away
from barotick.functions.times import (
    format_iso_timestamp,
    round_to_window,
    parse_iso_timestamp,
    utc_date,
    floor_to_window,
)
from barotick.functions.weather import pressure_anomaly, wind_severity
from tests.builders import at, create_df, collect_tuples


def evaluate(spark, expression, values, sql_type):
    return [
        row[0]
        for row in collect_tuples(
            create_df(spark, [(value,) for value in values], f"x {sql_type}").select(
                expression
            )
        )
    ]


def assert_evaluates_to(spark, expression, cases, sql_type):
    assert dict(zip(cases, evaluate(spark, expression, cases, sql_type))) == cases


def round_half_up(value: float, digits: int) -> float:
    return float(Decimal(repr(value)).quantize(Decimal(10) ** -digits, ROUND_HALF_UP))


def test_floor_to_window_rounds_down_even_before_epoch(spark):
    pre_epoch_time = datetime(1969, 12, 31, 23, 59, 59, 500000, timezone.utc)
    cases = {
        at(0): at(0),
        at(30, -1): at(0),
        at(30): at(30),
        pre_epoch_time: datetime(1969, 12, 31, 23, 30, tzinfo=timezone.utc),
        None: None,
    }
    assert_evaluates_to(
        spark, timestamp_seconds(floor_to_window("x")), cases, "timestamp"
    )


def test_round_to_window_breaks_ties_toward_full_hour(spark):
    cases = {
        at(15, -1): at(0),
        at(15): at(0),
        at(15, 1): at(30),
        at(45, -1): at(30),
        at(45): at(60),
    }
    assert_evaluates_to(
        spark, timestamp_seconds(round_to_window("x")), cases, "timestamp"
    )


def test_dates_are_utc(spark):
    assert_evaluates_to(
        spark,
        utc_date("x"),
        {at(0): date(2025, 9, 1), at(0, -1): date(2025, 8, 31)},
        "timestamp",
    )


def test_parses_only_iso_timestamps(spark):
    valid = {
        "2025-09-01T00:10:00+00:00": at(10),
        "2025-09-01T00:10:00.000001Z": at(10, 1),
        "2025-08-31T19:10:00-05:00": at(10),
        "2025-09-01T05:40:00+0530": at(10),
        "2025-09-01T00:10:00": at(10),
        "2025-09-01T00:10Z": at(10),
    }
    invalid = [
        "",
        "2025",
        "10:15",
        "04/08/2025 14:05",
        "2025-02-30T00:00:00Z",
        "2025-09-01T25:00:00Z",
        None,
    ]
    valid |= {
        "20250901T000500Z": at(5),
        "20250901T0105+0100": at(5),
        "20250901T000500,5": at(5, 500_000),
    }
    valid |= {"2025-09-01T00:05:00,5Z": at(5, 500_000)}
    invalid = [
        *invalid,
        "20250901",
        "20250901T00:05:00",
        "20250901T0005:00",
        "20250231T000500Z",
        "2025-09-01T00:05,5",
    ]
    assert_evaluates_to(
        spark, parse_iso_timestamp("x"), valid | dict.fromkeys(invalid), "string"
    )


def test_iso_format_omits_zero_fractional_seconds(spark):
    cases = {
        at(5): "2025-09-01T00:05:00+00:00",
        at(5, 120): "2025-09-01T00:05:00.000120+00:00",
        None: None,
    }
    assert_evaluates_to(spark, format_iso_timestamp("x"), cases, "timestamp")


@pytest.mark.parametrize("digits", [2, 4])
def test_rounding_is_exact_at_and_near_midpoints(spark, digits):
    rng = random.Random(digits)
    units = [
        rng.randrange(-(10**exponent), 10**exponent)
        for exponent in range(1, 17)
        for _ in range(200)
    ]
    midpoints = [(unit + offset) / 10**digits for unit in units for offset in (0, 0.5)]
    values = midpoints + [
        math.nextafter(value, direction)
        for value in midpoints
        for direction in (-math.inf, math.inf)
    ]
    actual = evaluate(spark, round_half_away(col("x"), digits), values, "double")
    assert actual == [round_half_up(value, digits) for value in values]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(-1e15, 1e15), min_size=30, max_size=60))
def test_rounding_matches_decimal_arithmetic(spark, values):
    actual = evaluate(spark, round_half_away(col("x"), 2), values, "double")
    assert actual == [round_half_up(value, 2) for value in values]


def test_rounding_avoids_negative_zero_and_overflow(spark):
    actual = evaluate(
        spark, round_half_away(col("x"), 2), [-0.001, 1e300, None], "double"
    )
    assert list(map(repr, actual)) == ["0.0", "1e+300", "None"]


@pytest.mark.parametrize(
    "values, expected",
    [
        ([28.79, 28.8], 28.8),
        ([-1.0, -1.01, None], -1.01),
        ([0.1, 0.2, 0.015], 0.11),
        ([None], None),
        ([1e300], 1e300),
    ],
)
def test_rounded_means_are_exact(spark, values, expected):
    mean = IncrementalMean("x", 2)
    totals_df = (
        create_df(spark, [(value,) for value in values], "x double")
        .groupBy("x")
        .agg(*mean.totals())
    )
    assert collect_tuples(
        totals_df.agg(*mean.merged_totals()).select(mean.value())
    ) == [(expected,)]


@pytest.mark.parametrize("digits", [None, 4])
def test_removing_large_value_from_mean_preserves_precision(spark, digits):
    mean = IncrementalMean("x", digits)
    totals_df = create_df(spark, [(1e30,), (0.25,), (0.5,)], "x double").agg(
        *mean.totals()
    )
    assert collect_tuples(
        totals_df.withColumns(mean.without(lit(1e30))).select(mean.value(), mean.count)
    ) == [(0.375, 2)]


def test_wind_severity_lower_bounds_are_inclusive(spark):
    cases = {
        33.0: "HURRICANE",
        32.99: "GALE",
        17.0: "GALE",
        7.0: "MODERATE",
        6.99: "CALM",
        None: "CALM",
    }
    assert_evaluates_to(spark, wind_severity(col("x")), cases, "double")


def test_pressure_anomaly(spark):
    assert_evaluates_to(
        spark,
        pressure_anomaly(col("x")),
        {1013.25: 0.0, 1000.125: -13.13, None: None},
        "double",
    )
