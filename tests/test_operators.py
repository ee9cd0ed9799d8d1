"""Tests comparing skew-resistant operators with naive implementations on inputs skewed enough to trigger splitting."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_micros

from barotick.operators import enrich
from barotick.operators.asof import join_latest, join_nearest, range_join
from barotick.operators.drift import drift_moves
from barotick.operators.joins import (
    BROADCAST_SETTING,
    MaterializedLookup,
    fan_out_join,
    size_aware_join,
    skew_join,
)
from barotick.operators.ordered import with_preceding_max, with_previous, with_rank
from barotick.operators.ranks import percentile_position, get_values_at_ranks
from barotick.operators.sessions import merge_intervals, sessionize
from barotick.plans.quality import compute_interval_percentiles
from barotick.session import SORT_ROWS_SETTING
from tests.builders import (
    at,
    collect_multiset,
    create_df,
    create_file_backed_df,
    ticks,
    collect_tuples,
)

ROW_SCHEMA = "key string, time timestamp, value double"
NUM_ROWS = 60_000


def generate_skewed_rows(kind: str) -> list[tuple]:
    """Generate low-frequency keys with nulls, plus a hot key holding two thirds of the rows, distributed per `kind`."""
    rng = random.Random(kind)
    generate_hot_values = {
        "busy key": lambda: (at(rng.randrange(100_000)), rng.random()),
        "one instant": lambda: (at(7), rng.random()),
        "copies": lambda: (at(7), 0.5),
    }[kind]
    keys = ["a", "hot", "Hot", "hot ", "é", "", None, *map(str, range(200))]
    uniform_rows = [
        (rng.choice(keys), at(rng.choice([None, *range(20)])), rng.random())
        for _ in range(NUM_ROWS // 3)
    ]
    rows = uniform_rows + [
        ("hot", *generate_hot_values()) for _ in range(NUM_ROWS - len(uniform_rows))
    ]
    rng.shuffle(rows)
    return rows


def group_and_sort_rows(rows: list[tuple]) -> list[list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] or at(-1), row[2])):
        groups[row[0]].append(row)
    return list(groups.values())


def get_max_partition_fraction(df) -> float:
    """Return the largest partition's share of rows, selecting all columns so Spark cannot prune the step under test."""
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def many_tasks(configure):
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def small_sorts(configure):
    """Configure two shuffle partitions and a per-task sort size at which NUM_ROWS needs 40 tasks."""
    configure("spark.sql.shuffle.partitions", 2)
    configure(SORT_ROWS_SETTING, NUM_ROWS // 40)


@pytest.mark.parametrize("kind", ["busy key", "one instant", "copies"])
def test_with_previous_is_exact_and_splits_hot_key(spark, many_tasks, kind):
    rows = generate_skewed_rows(kind)
    result_df = with_previous(
        create_file_backed_df(spark, rows, ROW_SCHEMA),
        ["key"],
        ["time", "value"],
        {"since": "time", "before": "value"},
    )
    pairs = (
        zip(group, [(None, None, None), *group]) for group in group_and_sort_rows(rows)
    )
    assert collect_multiset(result_df) == Counter(
        row + prev_row[1:] for row, prev_row in itertools.chain(*pairs)
    )
    assert get_max_partition_fraction(result_df) < 0.3


@pytest.mark.parametrize("kind", ["busy key", "copies"])
def test_preceding_max_propagates_across_partitions(spark, many_tasks, kind):
    rows = generate_skewed_rows(kind)
    expected = Counter()
    for group in group_and_sort_rows(rows):
        preceding_maxima = [None, *itertools.accumulate((row[2] for row in group), max)]
        expected.update(
            (*row, preceding_max) for row, preceding_max in zip(group, preceding_maxima)
        )
    result_df = with_preceding_max(
        create_file_backed_df(spark, rows, ROW_SCHEMA),
        ["key"],
        ["time", "value"],
        col("value"),
        "peak",
    )
    assert collect_multiset(result_df) == expected
    assert get_max_partition_fraction(result_df) < 0.3


@pytest.mark.parametrize(
    "kind, hot", [("busy key", "hot"), ("busy key", None), ("copies", "hot")]
)
def test_ranks_are_consecutive_across_partitions(spark, small_sorts, kind, hot):
    rows = [
        (hot if key == "hot" else key, *rest)
        for key, *rest in generate_skewed_rows(kind)
    ]
    result_df = with_rank(
        create_file_backed_df(spark, rows, ROW_SCHEMA),
        ["key"],
        ["time", "value"],
        "rank",
        "size",
    )
    assert collect_multiset(result_df) == Counter(
        (*row, n, len(group))
        for group in group_and_sort_rows(rows)
        for n, row in enumerate(group, 1)
    )
    assert get_max_partition_fraction(result_df) < 0.3


@pytest.mark.parametrize("key_count", [1, 1000])
@pytest.mark.parametrize("step", ["previous", "greatest before", "join"])
def test_large_sort_scales_beyond_configured_shuffle_partitions(
    spark, small_sorts, step, key_count
):
    df = spark.range(NUM_ROWS, numPartitions=4).select(
        (col("id") % key_count).alias("key"), "id"
    )
    if step == "join":
        result_df = skew_join(
            df, spark.range(key_count).selectExpr("id AS key", "-id AS other"), ["key"]
        )
        expected_values = [-(n % key_count) for n in range(NUM_ROWS)]
    else:
        result_df = (
            with_previous(df, ["key"], ["id"], {"other": "id"})
            if step == "previous"
            else with_preceding_max(df, ["key"], ["id"], col("id"), "other")
        )
        expected_values = [None] * key_count + list(range(NUM_ROWS - key_count))
    assert collect_multiset(result_df) == Counter(
        (n % key_count, n, value) for n, value in enumerate(expected_values)
    )
    assert get_max_partition_fraction(result_df) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_size_aware_join_uses_salting_above_broadcast_threshold(
    spark, configure, capsys, how
):
    large_df = create_df(
        spark,
        [(1, "hot")] * 300 + [(2, "b"), (3, "c"), (None, "d")],
        "key int, name string",
    )
    small_df = create_df(
        spark, [(1, "x"), (1, "y"), (2, "z"), (None, "w")], "key int, other string"
    )
    expected = collect_multiset(large_df.join(small_df, "key", how))
    for threshold, is_broadcast in ((1000, True), (10, False)):
        configure(BROADCAST_SETTING, threshold)
        joined_df = size_aware_join(large_df, small_df, ["key"], how)
        joined_df.explain()
        plan = capsys.readouterr().out
        assert ("BroadcastHashJoin [key" in plan, "SortMergeJoin [key" in plan) == (
            is_broadcast,
            not is_broadcast,
        )
        assert collect_multiset(joined_df) == expected


def test_broadcast_check_uses_uncompressed_size(spark, configure):
    configure(BROADCAST_SETTING, 100_000)
    expressions = [
        "id",
        "CAST(NULL AS string)",
        "repeat('x', 2000)",
        "array_repeat(0L, 200)",
    ]
    fits_broadcast = [
        MaterializedLookup(
            spark.range(100).selectExpr(f"{expr} AS value")
        ).fits_broadcast
        for expr in expressions
    ]
    assert fits_broadcast == [True, True, False, False]


@pytest.mark.parametrize("hot", [7, None])
@pytest.mark.parametrize("how", ["left", "left_anti", "fan out"])
def test_shuffle_join_distributes_hot_key_across_partitions(
    spark, many_tasks, hot, how
):
    large_df = create_df(
        spark,
        [(hot if n % 3 else n % 500, n) for n in range(NUM_ROWS)],
        "key int, n int",
    )
    small_df = create_df(
        spark,
        [(key, other) for key in range(400) for other in "xy"],
        "key bigint, other string",
    )
    joined_df = (
        fan_out_join(large_df, small_df, ["key"])
        if how == "fan out"
        else skew_join(large_df, small_df, ["key"], how)
    )
    assert collect_multiset(joined_df) == collect_multiset(
        large_df.join(small_df, "key", how.replace("fan out", "inner"))
    )
    assert get_max_partition_fraction(joined_df) < 0.3


def test_partition_assignment_is_stable_under_floating_point_error(spark, many_tasks):
    def get_partition_assignments(mean):
        large_df = spark.range(500, numPartitions=2).withColumns(
            {"key": lit(1), "mean": lit(mean)}
        )
        joined_df = fan_out_join(large_df, create_df(spark, [(1,)], "key int"), ["key"])
        return collect_multiset(
            joined_df.withColumn("task", spark_partition_id()), "id", "task"
        )

    assert get_partition_assignments(0.3) == get_partition_assignments(0.1 + 0.2)


def test_range_join_bounds_are_inclusive_for_any_interval_length(spark):
    rng = random.Random(4)
    starts = [rng.randrange(-(2**40), 2**40) for _ in range(120)]
    intervals = [
        (n, start, start + 2 ** (n // 3) + n % 3 - 1) for n, start in enumerate(starts)
    ]
    timestamps = [
        bound + offset
        for _, *bounds in intervals
        for bound in bounds
        for offset in (-1, 0, 1)
    ]
    probes_df = create_df(spark, zip(timestamps), "micros bigint").withColumn(
        "time", timestamp_micros("micros")
    )
    joined_df = range_join(
        probes_df,
        "time",
        create_df(spark, intervals, "n int, span_start bigint, span_end bigint"),
    )
    assert collect_multiset(joined_df, "micros", "n") == Counter(
        (t, n) for t in timestamps for n, start, end in intervals if start <= t <= end
    )


@pytest.mark.parametrize("join", [join_latest, join_nearest])
@pytest.mark.parametrize(
    "probe_count, event_count", [(300, 150), (40, 30_000), (30_000, 40)]
)
def test_as_of_joins_match_brute_force_search(spark, join, probe_count, event_count):
    rng = random.Random(1)

    def generate_timestamp():
        return at(5 * rng.randrange(-100, 100), rng.choice([0, 0, 1]))

    probes = [(probe_id, generate_timestamp()) for probe_id in range(probe_count)] + [
        (-1, at(5000))
    ]
    events = [
        (rng.choice("aaab"), generate_timestamp(), rng.choice([1.0, 2.0, None]))
        for _ in range(event_count)
    ]

    def find_best_match(probe_time, series_id):
        candidates = [
            row
            for row in events
            if row[0] == series_id and abs((row[1] - probe_time).total_seconds()) <= 600
        ]
        if join is join_nearest:
            return min(
                candidates,
                key=lambda row: (abs(row[1] - probe_time), row[1], row[2] or 0),
                default=None,
            )
        return max(
            (row for row in candidates if row[1] <= probe_time),
            key=lambda row: (row[1], row[2] or 0),
            default=None,
        )

    expected = Counter(
        probe + match
        for probe in probes
        for series_id in "ab"
        if (match := find_best_match(probe[1], series_id))
    )
    probes_df = create_df(spark, probes, "id int, moment timestamp")
    assert (
        collect_multiset(
            join(
                probes_df,
                "moment",
                create_file_backed_df(spark, events, ROW_SCHEMA),
                "key",
                "time",
                600,
            )
        )
        == expected
    )


def test_gap_equal_to_timeout_continues_session(spark):
    times = [at(-1), at(29), at(29), at(59), at(89, 1), at(500)]
    events_df = create_df(
        spark,
        [("a", time) for time in times] + [("b", at(70))],
        "key string, event_time timestamp",
    )
    assert set(
        collect_tuples(sessionize(events_df, "key", 1800, {"events": (F.sum, lit(1))}))
    ) == {
        ("a", at(-1), at(59), 4),
        ("a", at(89, 1), at(89, 1), 1),
        ("a", at(500), at(500), 1),
        ("b", at(70), at(70), 1),
    }


def test_merge_intervals_handles_nested_intervals(spark):
    intervals = [("a", at(0), at(300)), ("a", at(60), at(60)), ("a", at(330), at(331))]
    merged_df = merge_intervals(
        create_df(
            spark,
            intervals,
            "key string, session_start timestamp, session_end timestamp",
        ),
        "key",
        1800,
    )
    assert collect_tuples(merged_df) == [("a", at(0), at(331))]


def test_order_statistics_match_sorting(spark):
    rng = random.Random(2)
    groups = {
        "wide": [rng.randrange(-(10**10), 10**10) for _ in range(2000)],
        "narrow": [rng.randrange(-3, 3) for _ in range(2001)],
        "single": [5],
    }
    percentiles = (0, 50, 95, 100)
    df = create_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, v bigint",
    )
    result_df = get_values_at_ranks(
        df,
        ["key"],
        "v",
        {
            f"p{percentile}": percentile_position(percentile)
            for percentile in percentiles
        },
    )
    assert set(collect_tuples(result_df)) == {
        (
            key,
            len(values),
            *(
                sorted(values)[max(math.ceil(len(values) * p / 100), 1) - 1]
                for p in percentiles
            ),
        )
        for key, values in groups.items()
    }


def test_interval_percentiles_are_exact_and_ranked_in_parallel(
    spark, small_sorts, capsys
):
    rng = random.Random(5)
    gaps = {
        "uneven": [rng.randrange(1, 10**7) for _ in range(NUM_ROWS // 3)],
        "steady": [rng.choice([10**6] * 9 + [3 * 10**6]) for _ in range(NUM_ROWS // 2)],
        **{str(n): [rng.randrange(1, 10**9) for _ in range(n)] for n in range(1, 140)},
    }
    rows = [
        ("price", key, at(0, micros))
        for key in gaps
        for micros in itertools.accumulate(gaps[key], initial=0)
    ]
    result_df = compute_interval_percentiles(
        create_file_backed_df(
            spark,
            rows + rows[::50],
            "feed string, series_id string, event_time timestamp",
        )
    )

    def get_percentile_seconds(values, percentile):
        return (
            sorted(values)[max(math.ceil(len(values) * percentile / 100), 1) - 1]
            / 10**6
        )

    assert collect_multiset(result_df) == Counter(
        (
            "price",
            key,
            len(values),
            *(
                get_percentile_seconds(values, percentile)
                for percentile in (0, 50, 95, 100)
            ),
        )
        for key, values in gaps.items()
    )
    result_df.explain()
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out
    )
    assert 30 <= max(map(int, partition_counts)) <= 55


@pytest.mark.parametrize(
    "block_size, threshold", [(7, 5.0), (100, 0.29), (10_000, 5.0)]
)
def test_drift_moves_match_sequential_scan(spark, configure, block_size, threshold):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", block_size)
    rng, price, rows = random.Random(3), 0.5, []
    for _ in range(3000):
        price = max(
            round(
                price * rng.choice([1, 1, 0.99, 1.01, 0.997, 1.003, 0.998, 1.002]), 4
            ),
            0.01,
        )
        rows.append(
            ("walk", at(len(rows) // 2), rng.choice([price] * 200 + [0.0, -1.0, 1.0]))
        )
    rows += rows[:100] + [
        ("edge", at(n), value)
        for n, value in enumerate([1.0, 1.05, 1.05004, 1.05005, 1.05006])
    ]

    expected = []
    for anchor, *later_ticks in group_and_sort_rows(
        [row for row in rows if row[2] > 0]
    ):
        for tick in later_ticks:
            drift_pct = Decimal(repr((tick[2] - anchor[2]) / anchor[2] * 100)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
            if abs(float(drift_pct)) > threshold:
                expected.append((*tick, *anchor[1:], float(drift_pct)))
                anchor = tick
    result_df = drift_moves(
        create_df(
            spark, rows, "market_id string, event_time timestamp, yes_price double"
        ),
        threshold,
    )
    assert collect_multiset(result_df) == Counter(expected)


def test_price_changes_match_known_values(spark):
    prices = [0.10, 0.12, None, 0.12, 0.0, 0.05]
    changes_df = enrich.price_changes(
        ticks(spark, *[("a", minute, price) for minute, price in enumerate(prices)])
    )
    assert collect_tuples(
        changes_df.orderBy("event_time"),
        "price_change",
        "price_change_pct",
        "price_direction",
    ) == [
        (0.02, 20.0, "UP"),
        (0.0, 0.0, "FLAT"),
        (-0.12, -100.0, "DOWN"),
        (0.05, None, "UP"),
    ]


def test_price_moves_exclude_exactly_five_percent_and_allow_flat_direction(spark):
    prices_by_market = {
        "five": (1.0, 1.05),
        "over": (1.0, 0.9499),
        "tiny": (0.0001, 0.00014),
        "from zero": (0.0, 1.0),
    }
    rows = [
        (market, minute, price)
        for market, prices in prices_by_market.items()
        for minute, price in enumerate(prices)
    ]
    moves_df = enrich.price_moves(ticks(spark, *rows))
    assert set(
        collect_tuples(moves_df, "market_id", "abs_change_pct", "price_direction")
    ) == {
        ("over", 5.01, "DOWN"),
        ("tiny", 40.0, "FLAT"),
    }
