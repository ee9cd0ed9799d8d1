"""Incrementally merge ticks into silver in event-time order, however late they arrive.

A new tick affects at most the next row, which falls on the same day or on the next day with ticks for that market.
A small index identifies the affected *market days* and the price preceding each one, so only those days are
re-sorted. The cost scales with the incoming batch rather than the full history.
"""

import logging
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lag, lit, struct, when

from barotick.catalog import job
from barotick.defaults import LOAD_CUTOFF
from barotick.functions.times import utc_date
from barotick.operators import merge
from barotick.operators.enrich import (
    EVENT_ORDER,
    filter_not_null,
    split_by_ingestion_time,
    usable_ticks,
    with_price_change,
)
from barotick.operators.joins import MaterializedLookup
from barotick.operators.ordered import with_previous
from barotick.sources.lake import SILVER_TICKS, Lake
from barotick.sources.landing import Landing
from barotick.sources.loads import Load
from barotick.sources.scratch import materialize_with_metric, temporary_scratch
from barotick.sources.table import TableSpec, day_of

log = logging.getLogger(__name__)

_TICK_STRUCT = "struct<event_time: timestamp, yes_price: double>"
MARKET_DAY_KEY = ("market_id", "event_date")
MARKET_DAYS = TableSpec(
    "silver/market_days",
    f"market_id string, event_date date, price_before double, first_tick {_TICK_STRUCT}, last_tick {_TICK_STRUCT}",
)

# Load order, used as a tie-breaker for ticks with the same event time and price.
_FIRST, _ORIGINAL, _REPEAT, _NEW = range(4)

_union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)


def merge_arrivals(lake: Lake, arrivals: DataFrame, load: Load) -> None:
    """Merge ``arrivals`` into silver, producing the same result as a full rebuild.

    Silver must have been built by this function from the start. The merge is idempotent per ``load``. The index is
    written last, so retrying an interrupted load completes it.
    """
    silver = lake.table(SILVER_TICKS)
    index = lake.table(MARKET_DAYS)
    if merge.has_other_writers(silver, index, load):
        raise ValueError(
            f"{silver.path} holds rows that its index does not know, so it cannot be repaired"
        )
    if index.version().holds(load):
        return
    arrivals = _with_event_date(usable_ticks(arrivals))
    affected_days_agg = collect_set(
        when(col("is_touched"), day_of(col("first_tick.event_time")))
    )
    with temporary_scratch(lake.spark):
        market_days, days = materialize_with_metric(
            _update_index(index.read(), arrivals), affected_days_agg
        )
        parts = silver.parts_on(days)
        existing = _with_event_date(silver.read(parts, with_changes=True))
        row_count = silver.replace(
            parts,
            _recompute_market_days(
                existing, market_days.where("is_touched"), arrivals, load
            ),
            load,
        )
        index.overwrite(market_days, load)
    log.info("late ticks: rewrote %d rows on %d days", row_count, len(days))


def _with_event_date(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn("event_date", utc_date("event_time"))


def _update_index(index: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return the updated index, setting ``is_touched`` on days with new ticks or a changed preceding price.

    ``former_first`` holds the market's earliest tick before this load, which has no row in silver.
    """
    tick = struct(*EVENT_ORDER)
    former_first = col("former_first")
    existing_entries = index.withColumns(
        {"former_first": col("first_tick"), "is_new": lit(False)}
    )
    new_entries = arrivals.withColumns(
        {"first_tick": tick, "last_tick": tick, "is_new": lit(True)}
    )
    aggregations = {
        "first_tick": F.min,
        "last_tick": F.max,
        "former_first": F.min,
        "price_before": F.max,
        "is_new": F.max,
    }
    market_window = Window.partitionBy("market_id").orderBy("event_date")
    price_before = lag("last_tick.yes_price").over(market_window)
    return (
        _union_by_name(existing_entries, new_entries)
        .groupBy(*MARKET_DAY_KEY)
        .agg(*[agg_func(name).alias(name) for name, agg_func in aggregations.items()])
        .withColumns(
            {
                "is_touched": col("is_new")
                | ~price_before.eqNullSafe(col("price_before")),
                "price_before": price_before,
                "former_first": when(
                    count(former_first).over(market_window) == 1, former_first
                ),
            }
        )
    )


def _recompute_market_days(
    existing: DataFrame, affected_days: DataFrame, arrivals: DataFrame, load: Load
) -> DataFrame:
    """Return the ``existing`` silver rows with ``affected_days`` recomputed from existing and new ticks."""
    lookup = MaterializedLookup(affected_days.select(*MARKET_DAY_KEY))
    stored_prev_price = col("stored_prev_price")
    affected_ticks = lookup.join(
        existing, MARKET_DAY_KEY, "left_semi"
    ).withColumnRenamed("prev_price", "stored_prev_price")
    tick_dfs = [
        # Seed each day with its preceding price. The null event time sorts first, so the seed emits no output row.
        filter_not_null(affected_days, "price_before").select(
            *MARKET_DAY_KEY, col("price_before").alias("yes_price")
        ),
        filter_not_null(affected_days, "former_first").select(
            *MARKET_DAY_KEY, "former_first.*", lit(_FIRST).alias("age")
        ),
        affected_ticks.withColumn(
            "age",
            when(stored_prev_price != col("yes_price"), _ORIGINAL).otherwise(_REPEAT),
        ),
        arrivals.withColumn("age", lit(_NEW)),
    ]
    lagged = with_previous(
        reduce(_union_by_name, tick_dfs),
        MARKET_DAY_KEY,
        (*EVENT_ORDER, "age"),
        {"prev_price": "yes_price"},
    )
    change_type = when(stored_prev_price.isNull(), merge.INSERTED).when(
        stored_prev_price != col("prev_price"), merge.UPDATED
    )
    return _union_by_name(
        lookup.join(existing, MARKET_DAY_KEY, "left_anti"),
        merge.mark(with_price_change(lagged), load, change_type),
    )


@job
def silver_late_tick_repair(
    spark: SparkSession, data_dir: str, cutoff: datetime = LOAD_CUTOFF
) -> DataFrame:
    """Build silver up to a cutoff, then merge late-arriving ticks and correct the rows that follow them.

    The result matches a full rebuild. ``merge_action`` indicates whether the merge 'inserted' a row, 'updated' its
    previous price or 'kept' it unchanged.
    """
    lake = Lake.scratch(spark, by_day=True)
    for load_number, arrivals in enumerate(
        split_by_ingestion_time(Landing(spark, data_dir).ticks, cutoff)
    ):
        load = Load("arrivals", load_number)
        merge_arrivals(lake, arrivals, load)
    return merge.read_with_change_type(lake.table(SILVER_TICKS), load, "merge_action")
