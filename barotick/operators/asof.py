"""As-of joins that match each probe row to an event from every series.

Events are first converted to *spans*, the validity intervals in which each event is the match. Spans within a series
never overlap, so a probe only looks up the span that contains it instead of joining to all nearby events. The
probes are never sorted, and are not shuffled if the spans are small enough to broadcast.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    sequence,
    shiftright,
    struct,
    timestamp_micros,
    unix_micros,
)

from barotick.functions.times import MICROS_PER_SECOND
from barotick.operators.joins import MaterializedLookup
from barotick.operators.ordered import with_previous
from barotick.sources.scratch import materialize

# Time buckets grow by a factor of 2**3 from one grid level to the next.
GRID_STEP_BITS = 3
_MAX_EPOCH_MICROS = 2**62


def join_latest(
    probes: DataFrame,
    probe_time: str,
    events: DataFrame,
    series: str,
    event_time: str,
    tolerance_seconds: int,
) -> DataFrame:
    """Join each probe to each series' latest event at or before the probe time, within the tolerance.

    Timestamp ties resolve to the greatest event, comparing the other columns in order with nulls lowest. ``events``
    is read several times, so materialize it if it is expensive to compute.
    """
    return range_join(
        probes,
        probe_time,
        _validity_intervals(
            events, series, event_time, tolerance_seconds, look_ahead=False
        ),
    )


def join_nearest(
    probes: DataFrame,
    probe_time: str,
    events: DataFrame,
    series: str,
    event_time: str,
    tolerance_seconds: int,
) -> DataFrame:
    """Join each probe to each series' nearest event, within the tolerance in either direction.

    Distance ties resolve to the earlier event, and timestamp ties to the smallest by the other columns.
    """
    min_event = F.min(struct(*events.drop(series, event_time).columns)).alias("_least")
    deduplicated = materialize(
        events.groupBy(series, event_time)
        .agg(min_event)
        .select(series, event_time, "_least.*")
    )
    return range_join(
        probes,
        probe_time,
        _validity_intervals(
            deduplicated, series, event_time, tolerance_seconds, look_ahead=True
        ),
    )


def range_join(probes: DataFrame, probe_time: str, spans: DataFrame) -> DataFrame:
    """Join each probe to the spans containing it; ``span_start`` and ``span_end`` are inclusive epoch microseconds.

    The range join runs as an equi-join on time buckets. No single bucket size suits both sparse and bursty data, so
    each span is indexed in the finest grid where it overlaps at most two buckets, and a probe looks up its bucket in
    every grid in use. A bucket then holds at most about ten spans per series, regardless of event density.
    """
    start = col("span_start")
    end = col("span_end")
    probe_micros = unix_micros(probe_time)

    def to_bucket(micros: Column) -> Column:
        return call_function("shiftright", micros, col("_grid"))

    observation = Observation()
    span_index = MaterializedLookup(
        spans.withColumn(
            "_grid",
            ceil(log2(end - start + 1) / GRID_STEP_BITS).cast("int") * GRID_STEP_BITS,
        )
        .withColumn("_cell", explode(sequence(to_bucket(start), to_bucket(end))))
        .observe(observation, collect_set("_grid").alias("grids"))
    )
    grids = lit(sorted(observation.get["grids"])).cast("array<int>")
    bucketed_probes = probes.withColumn("_grid", explode(grids)).withColumn(
        "_cell", to_bucket(probe_micros)
    )
    matches = span_index.join(bucketed_probes, ["_grid", "_cell"]).where(
        probe_micros.between(start, end)
    )
    return matches.drop("_grid", "_cell", "span_start", "span_end")


def _validity_intervals(
    events: DataFrame,
    series: str,
    event_time: str,
    tolerance_seconds: int,
    look_ahead: bool,
) -> DataFrame:
    """Build spans by assigning each gap between events to the earlier one, or half to each with ``look_ahead``."""
    columns = [event_time, *events.drop(series, event_time).columns]
    # Add a far-future sentinel row per series so that its last real event has a successor.
    sentinels = (
        events.select(series).distinct().withColumn(event_time, lit(_MAX_EPOCH_MICROS))
    )
    timeline = events.withColumn(event_time, unix_micros(event_time)).unionByName(
        sentinels, allowMissingColumns=True
    )
    lagged = with_previous(
        timeline, [series], columns, {f"_earlier_{name}": name for name in columns}
    )

    def build_span(prefix: str, start: Column, end: Column) -> Column:
        event_columns = [col(prefix + name).alias(name) for name in columns]
        return struct(*event_columns, start.alias("span_start"), end.alias("span_end"))

    prev_time = col(f"_earlier_{event_time}")
    current_time = col(event_time)
    tolerance_micros = tolerance_seconds * MICROS_PER_SECOND
    boundary = (
        shiftright(prev_time + current_time, 1) if look_ahead else current_time - 1
    )
    spans = [
        build_span(
            "_earlier_", prev_time, least(boundary, prev_time + tolerance_micros)
        )
    ]
    if look_ahead:
        spans.append(
            build_span(
                "",
                greatest(boundary + 1, current_time - tolerance_micros),
                current_time - 1,
            )
        )
    return (
        lagged.select(series, inline(array(*spans)))
        .where(
            (col("span_start") <= col("span_end"))
            & (col(event_time) < _MAX_EPOCH_MICROS)
        )
        .withColumn(event_time, timestamp_micros(event_time))
    )
