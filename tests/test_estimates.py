"""Tests comparing sketch- and sample-based estimates with exact results."""

import bisect
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from barotick.catalog import build_standalone_sql
from barotick.plans import moves, trading
from tests.builders import at, create_df, collect_tuples
from tests.compare import run_sql


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dirs, data
):
    sizes_by_market = defaultdict(list)
    for row in run_sql(
        build_standalone_sql("silver_price_changes"), data_dirs[data]
    ).to_pylist():
        if row["price_change_pct"]:
            for group in (row["market_id"], None):
                bisect.insort(sizes_by_market[group], abs(row["price_change_pct"]))

    result = collect_tuples(moves.approx_move_size_quantiles(spark, data_dirs[data]))
    assert {market: count for market, count, *_ in result} == {
        market: len(sizes) for market, sizes in sizes_by_market.items()
    }
    for market, count, *estimates in result:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(moves.SIZE_QUANTILES.values(), estimates):
            ranks = [
                rank
                for rank, size in enumerate(sizes_by_market[market], 1)
                if size == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_active_market_counts_use_calendar_days_and_ignore_duplicates(spark):
    rng = random.Random(0)
    sizes_by_day = {0: 20_000, 1: 3, 6: 5000, 7: 1, 14: 40}
    ids_by_day = {
        day: [f"m{rng.randrange(30_000)}" for _ in range(size)] + ["", "M1"] * 2
        for day, size in sizes_by_day.items()
    }
    rows = [
        (market, at(day * 1440 + 1439), 0.5)
        for day, markets in ids_by_day.items()
        for market in markets
    ]
    invalid_rows = [(None, at(0), 0.5), ("x", None, 0.5), ("x", at(3 * 1440), None)]
    ticks_df = create_df(
        spark,
        rows + invalid_rows,
        "market_id string, event_time timestamp, yes_price double",
    )

    def expected_count(end_day, window_days):
        markets = {
            market
            for day in sizes_by_day
            if 0 <= end_day - day < window_days
            for market in ids_by_day[day]
        }
        return pytest.approx(len(markets), rel=0.02)

    assert sorted(collect_tuples(trading.estimate_active_markets(ticks_df))) == [
        (
            at(0).date() + timedelta(day),
            len(ids_by_day[day]),
            expected_count(day, 1),
            expected_count(day, 7),
            expected_count(day, 99),
        )
        for day in sizes_by_day
    ]
