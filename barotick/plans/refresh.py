"""Incrementally refresh the gold signals with new and late-arriving rows, without rescanning bronze history.

Running totals are stored alongside the signals, with one row per window and market or location. New rows are merged
into the totals, and only windows whose rounded metrics change are rejoined and rewritten. Change detection runs on
the totals, before the join fans out the rows, so the stored signals are never read.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, struct, when

from barotick.catalog import job
from barotick.defaults import LOAD_CUTOFF
from barotick.functions.numbers import IncrementalMean
from barotick.operators import merge
from barotick.operators.enrich import (
    filter_not_null,
    split_by_ingestion_time,
    usable_ticks,
)
from barotick.operators.joins import join_on_window
from barotick.operators.series import (
    repartition_by_time,
    price_means,
    totals_excluding_first_tick,
)
from barotick.plans.gold import (
    PRICE_MEAN,
    WEATHER_MEANS,
    compute_rounded_weather_means,
    weather_totals,
)
from barotick.session import run_concurrently
from barotick.sources.lake import GOLD_SIGNALS, Lake
from barotick.sources.landing import Landing
from barotick.sources.loads import Load
from barotick.sources.scratch import materialize_with_metric, temporary_scratch
from barotick.sources.table import TableSpec, day_of, day_of_part, window_name

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _RunningTotalsSpec:
    """Running totals for one side of the signals join. If ``counted`` is set, the signals include its value count."""

    name: str
    series: str
    means: tuple[IncrementalMean, ...]
    counted: bool = False

    @property
    def spec(self) -> TableSpec:
        schema_ddl = ", ".join(
            [
                "window_ts bigint",
                f"{self.series} string",
                *[mean.ddl for mean in self.means],
            ]
        )
        return TableSpec(self.name, schema_ddl, time="window_ts", tracks_changes=True)

    @property
    def figures(self) -> Column:
        """Struct of the signal metrics derived from a totals row, used for change detection."""
        return struct(
            *[mean.value() for mean in self.means],
            *[mean.count for mean in self.means if self.counted],
        )

    @property
    def has_rows(self) -> Column:
        return self.means[0].count > 0 if self.counted else lit(True)


_PRICE_TOTALS = _RunningTotalsSpec(
    "gold/price_totals", "market_id", (PRICE_MEAN,), counted=True
)
_WEATHER_TOTALS = _RunningTotalsSpec(
    "gold/weather_totals", "location_id", tuple(WEATHER_MEANS.values())
)
# Each market's first tick is excluded from the totals. Store it so it can be counted if an earlier tick arrives late.
FIRST_TICKS = TableSpec(
    "gold/first_ticks", "event_time timestamp, market_id string, yes_price double"
)
TABLES = (GOLD_SIGNALS, _PRICE_TOTALS.spec, _WEATHER_TOTALS.spec, FIRST_TICKS)


def refresh_signals(
    lake: Lake, ticks: DataFrame, readings: DataFrame, load: Load
) -> None:
    """Merge bronze rows into the signals table regardless of lateness, rewriting only the changed windows.

    The table must have been built exclusively by this function. The refresh is idempotent per ``load``. The
    first-ticks table is written last, so retrying an interrupted load completes it.
    """
    gold_table = lake.table(GOLD_SIGNALS)
    first_ticks_table = lake.table(FIRST_TICKS)
    if merge.has_other_writers(gold_table, first_ticks_table, load):
        raise ValueError(
            f"{gold_table.path} holds rows that its totals do not know, so it cannot be refreshed"
        )
    if first_ticks_table.version().holds(load):
        return
    combined_ticks = usable_ticks(ticks).unionByName(first_ticks_table.read())
    with temporary_scratch(lake.spark):
        (price_totals, price_days), (_, weather_days) = run_concurrently(
            lake.spark,
            lambda: _upsert_totals(
                lake,
                _PRICE_TOTALS,
                totals_excluding_first_tick(combined_ticks, PRICE_MEAN),
                load,
            ),
            lambda: _upsert_totals(
                lake, _WEATHER_TOTALS, weather_totals(readings), load
            ),
        )
        _derive_signals(
            lake, _changed_windows(lake, {*price_days, *weather_days}, load), load
        )
        first_ticks_table.overwrite(
            filter_not_null(price_totals, "left_out").select("market_id", "left_out.*"),
            load,
        )


def _upsert_totals(
    lake: Lake, side: _RunningTotalsSpec, new_totals: DataFrame, load: Load
) -> tuple[DataFrame, list[str]]:
    """Add ``new_totals`` to the stored totals, marking rows as inserted if new or updated if their metrics change.

    Returns a materialized copy of ``new_totals`` and the affected days.
    """
    table = lake.table(side.spec)
    previous_metrics = col("before")
    new_totals, affected_days = materialize_with_metric(
        new_totals, collect_set(when(side.has_rows, day_of(col("window_ts"))))
    )
    partitions = table.parts_on(affected_days)
    merged_totals = (
        table.read(partitions)
        .withColumn("before", side.figures)
        .unionByName(new_totals.where(side.has_rows), allowMissingColumns=True)
        .groupBy("window_ts", side.series)
        .agg(
            *[total for mean in side.means for total in mean.merged_totals()],
            F.max(previous_metrics).alias("before"),
        )
    )
    change_type = when(previous_metrics.isNull(), merge.INSERTED).when(
        previous_metrics != side.figures, merge.UPDATED
    )
    table.replace(partitions, merge.mark(merged_totals, load, change_type), load)
    return new_totals, affected_days


def _changed_windows(lake: Lake, days: Collection[str], load: Load) -> set[str]:
    """Collect the windows in ``days`` whose price or weather metrics were changed by ``load`` (at most 48 per day)."""
    tables = [lake.table(side.spec) for side in (_PRICE_TOTALS, _WEATHER_TOTALS)]
    prices, weather = (
        table.read(table.parts_on(days), with_changes=True) for table in tables
    )
    changed_totals = prices.unionByName(weather, allowMissingColumns=True).where(
        merge.change_type_for_load(load).isNotNull()
    )
    return set(
        changed_totals.agg(collect_set(window_name(col("window_ts")))).first()[0]
    )


def _derive_signals(lake: Lake, windows: set[str], load: Load) -> None:
    """Overwrite the signals for ``windows`` with the joined totals. A row is inserted or updated if either side is."""
    gold_table = lake.table(replace(GOLD_SIGNALS, by_window=True))
    partitions = gold_table.parts_on(windows)
    # A partition that spans multiple windows must be recomputed in full.
    stale_periods = windows | set(map(day_of_part, partitions))

    def read_affected_totals(side: _RunningTotalsSpec) -> DataFrame:
        table = lake.table(side.spec)
        window_ts = col("window_ts")
        if None in stale_periods:
            return table.read(with_changes=True)
        totals = table.read(table.parts_on(stale_periods), with_changes=True)
        with_periods = totals.withColumns(
            {"half_hour": window_name(window_ts), "day": day_of(window_ts)}
        )
        periods_sql = ", ".join(map(repr, stale_periods)) or "NULL"
        return with_periods.where(
            f"half_hour IN ({periods_sql}) OR day IN ({periods_sql})"
        ).select(*totals.columns)

    prices = price_means(
        repartition_by_time(read_affected_totals(_PRICE_TOTALS)),
        PRICE_MEAN,
        merge.change_type_for_load(load).alias("price_side"),
    )
    weather = compute_rounded_weather_means(
        read_affected_totals(_WEATHER_TOTALS),
        merge.change_type_for_load(load).alias("weather_side"),
    )
    side_change_types = col("price_side"), col("weather_side")
    change_type = when(
        lit(merge.INSERTED).isin(*side_change_types), merge.INSERTED
    ).otherwise(coalesce(*side_change_types))
    rows_written = gold_table.replace(
        partitions, merge.mark(join_on_window(prices, weather), load, change_type), load
    )
    log.info("signals: rewrote %d rows in %d windows", rows_written, len(windows))


@job
def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = LOAD_CUTOFF
) -> DataFrame:
    """Build the gold signals up to an ingestion cutoff, then incrementally refresh them with the remaining rows.

    The result matches a full rebuild. ``refresh_action`` is 'inserted' for new rows, 'updated' if the tick count or
    a rounded mean changed, and 'kept' for unchanged rows.
    """
    landing = Landing(spark, data_dir)
    lake = Lake.scratch(spark, by_day=True)
    batches = zip(
        split_by_ingestion_time(landing.ticks, cutoff),
        split_by_ingestion_time(landing.readings, cutoff),
    )
    for batch_id, (ticks, readings) in enumerate(batches):
        load = Load("arrivals", batch_id)
        refresh_signals(lake, ticks, readings, load)
    return merge.read_with_change_type(lake.table(GOLD_SIGNALS), load, "refresh_action")
