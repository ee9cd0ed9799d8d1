"""Tests for the physical plan structure of queries that are performance-critical at scale."""

import re

import pytest

from barotick.operators import enrich, series
from barotick.plans import gold, moves, storms
from barotick.session import get_shuffle_partitions
from barotick.sources.lake import GOLD_SIGNALS, SILVER_TICKS
from barotick.sources.landing import Landing


@pytest.fixture
def data(spark, data_dirs):
    return Landing(spark, data_dirs["sample"])


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_price_changes_shuffle_once_and_prune_columns(data, plan_of):
    plan = plan_of(enrich.price_changes(data.ticks))
    assert parse_plan_operators(plan).count("Exchange") == 1
    assert (
        "ReadSchema: struct<market_id:string,yes_price:double,event_time:timestamp>"
        in plan
    )
    assert "IsNotNull(yes_price)" in plan
    assert "Python" not in plan


def test_move_filter_is_pushed_down_to_silver_scan(data, lake, plan_of):
    silver_table = lake.table(SILVER_TICKS)
    silver_table.overwrite(enrich.price_changes(data.ticks))
    pushed_filters = "PushedFilters: [Or(GreaterThan(price_change_pct,5.0),LessThan(price_change_pct,-5.0))]"
    assert pushed_filters in plan_of(enrich.significant_moves(silver_table.read()))


@pytest.mark.parametrize("reduce", [series.price_windows, enrich.latest_prices])
def test_ticks_are_aggregated_before_shuffle(data, plan_of, reduce):
    operators = parse_plan_operators(plan_of(reduce(data.ticks)))
    assert operators.count("Scan") == 1
    pre_shuffle_operators = operators[: operators.index("Exchange")]
    assert pre_shuffle_operators[-1] == "HashAggregate" and not {
        "Sort",
        "SortAggregate",
    } & set(pre_shuffle_operators)


def test_storm_ticks_are_aggregated_before_sort(data, plan_of):
    operators = parse_plan_operators(
        plan_of(storms.prices_during_gales(data.spark, data.folder))
    )
    pre_sort_operators = operators[: operators.index("Sort")]
    assert (
        pre_sort_operators.count("HashAggregate") == 4 and "Union" in pre_sort_operators
    )


def test_moves_with_prevailing_weather_avoid_extra_shuffle(data, plan_of):
    operators = parse_plan_operators(
        plan_of(moves.moves_with_prevailing_weather(data.spark, data.folder))
    )
    assert "Exchange" not in operators and "Union" in operators


def test_gold_write_limits_file_count_without_post_join_shuffle(data, lake, plan_of):
    signals_df = gold.market_weather_signals(data.ticks, data.readings)
    operators = parse_plan_operators(plan_of(signals_df))
    assert "Exchange" not in operators[operators.index("BroadcastHashJoin") :]

    table = lake.table(GOLD_SIGNALS)
    table.overwrite(signals_df)
    assert len(table.read().inputFiles()) < len(
        table.version().parts
    ) + get_shuffle_partitions(data.spark)


def test_top_daily_moves_apply_window_group_limit_before_shuffle(data, plan_of):
    operators = parse_plan_operators(
        plan_of(moves.top_daily_moves(data.spark, data.folder))
    )
    assert operators[operators.index("WindowGroupLimit") + 1] == "Exchange"
