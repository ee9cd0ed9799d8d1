"""Streaming alerts for price moves that coincide with forecast changes, and for inactive markets."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from barotick.catalog import job
from barotick.defaults import CHANGE_THRESHOLD_HPA, LATENESS_SECONDS, MOVE_THRESHOLD_PCT
from barotick.functions.numbers import percent_change, round_half_away
from barotick.functions.times import (
    MICROS_PER_SECOND,
    WINDOW_SECONDS,
    micros_between,
    seconds_between,
    shift,
    floor_to_window,
)
from barotick.operators.endpoints import get_last_per_key
from barotick.operators.enrich import filter_not_null
from barotick.operators.joins import fan_out_join
from barotick.operators.ordered import with_previous
from barotick.operators.sessions import merge_intervals
from barotick.schemas import PRICE_FEED, SERIES_KEY, WEATHER_FEED
from barotick.session import cached
from barotick.sources.journal import JournalSpec
from barotick.sources.lake import Lake
from barotick.sources.landing import Landing
from barotick.sources.loads import Load
from barotick.streaming.replay import replay
from barotick.streaming.runner import (
    CONTINUOUS_TRIGGER,
    InputStream,
    Trigger,
    transform_streams,
    start_foreach_batch,
)
from barotick.streaming.state import ParquetStateStore

COINCIDENCE_SECONDS = WINDOW_SECONDS
SILENCE_SECONDS = WINDOW_SECONDS

COINCIDENCE_ALERTS = JournalSpec(
    "alerts/move_near_change",
    "market_id string, move_time timestamp, yes_price double, price_change_pct double, location_id string, "
    "change_time timestamp, pressure_sea_level double, pressure_change double, delay_seconds double",
)
SILENCE_ALERTS = JournalSpec(
    "alerts/silence", "market_id string, last_seen timestamp, alert_time timestamp"
)
LATE_HEARTBEATS = JournalSpec(
    "quarantine/overdue_sightings", "market_id string, event_time timestamp"
)

# An observation is a price or a pressure. It is an event if its change (``jump``, in percent or hPa) is significant.
_TICK_COLUMNS = ("market_id", "event_time", "yes_price")
_READING_COLUMNS = ("location_id", "event_time", "pressure_sea_level")
_OBSERVATION_COLUMNS = (*SERIES_KEY, "event_time", "value")
_OBSERVATION_SCHEMA = (
    "feed string, series_id string, event_time timestamp, value double"
)


def _quotes(ticks: DataFrame, readings: DataFrame) -> DataFrame:
    combined = ticks.select(lit(PRICE_FEED), *_TICK_COLUMNS).union(
        readings.select(lit(WEATHER_FEED), *_READING_COLUMNS)
    )
    return filter_not_null(combined.toDF(*_OBSERVATION_COLUMNS), *_OBSERVATION_COLUMNS)


def _detect_events(observations: DataFrame) -> DataFrame:
    """Return the significant price moves and forecast changes in ``observations``."""
    value = col("value")
    prev_value = col("before")
    is_price = col("feed") == PRICE_FEED
    return (
        with_previous(
            observations, SERIES_KEY, ["event_time", "value"], {"before": "value"}
        )
        .withColumn(
            "jump",
            when(is_price, percent_change(value, prev_value)).otherwise(
                value - prev_value
            ),
        )
        .withColumn("jump", round_half_away(col("jump"), 2))
        .where(
            F.abs("jump")
            > when(is_price, MOVE_THRESHOLD_PCT).otherwise(CHANGE_THRESHOLD_HPA)
        )
        .drop("before")
    )


def _join_coincident_events(events: DataFrame, within_seconds: int) -> DataFrame:
    """Join moves to forecast changes at most ``within_seconds`` apart, where at least one side ``is_new``.

    Each change is replicated to its own and both adjacent time buckets, so most candidate pairs are alerts.
    """

    def select_feed(feed: str, *column_names: str) -> DataFrame:
        feed_events = events.where(col("feed") == feed)
        return feed_events.select(
            "series_id", "event_time", "value", "jump", "is_new"
        ).toDF(*column_names)

    moves = select_feed(
        PRICE_FEED,
        "market_id",
        "move_time",
        "yes_price",
        "price_change_pct",
        "new_move",
    )
    changes = select_feed(
        WEATHER_FEED,
        "location_id",
        "change_time",
        "pressure_sea_level",
        "pressure_change",
        "new_change",
    )
    candidate_buckets = [
        floor_to_window("change_time", within_seconds) + offset * within_seconds
        for offset in (-1, 0, 1)
    ]
    pairs = fan_out_join(
        moves.withColumn("bucket", floor_to_window("move_time", within_seconds)),
        changes.withColumn("bucket", explode(array(*candidate_buckets))),
        ["bucket"],
    )
    is_in_range = (
        F.abs(micros_between("move_time", "change_time"))
        <= within_seconds * MICROS_PER_SECOND
    )
    return pairs.where(is_in_range & (col("new_move") | col("new_change"))).withColumn(
        "delay_seconds", seconds_between("move_time", "change_time")
    )


def _filter_unexpired_events(
    events: DataFrame, latest_observations: DataFrame, within_seconds: int
) -> DataFrame:
    """Keep the events that could still match a future event from the other feed."""
    watermarks = dict(
        latest_observations.groupBy("feed")
        .agg(unix_micros(F.max("event_time")))
        .collect()
    )
    other_watermark = when(
        col("feed") == PRICE_FEED, watermarks.get(WEATHER_FEED)
    ).otherwise(watermarks.get(PRICE_FEED))
    return events.where(
        other_watermark.isNull()
        | (
            unix_micros("event_time") + within_seconds * MICROS_PER_SECOND
            >= other_watermark
        )
    )


def start_coincidence_alerts(
    lake: Lake,
    ticks: InputStream,
    readings: InputStream,
    trigger: Trigger = CONTINUOUS_TRIGGER,
    within_seconds: int = COINCIDENCE_SECONDS,
) -> StreamingQuery:
    """Append an alert for each move and forecast change at most ``within_seconds`` apart.

    The alerts are exact if each feed arrives in event-time order; either feed may lag the other. A late observation
    is compared with the latest one in its series instead of its true predecessor. The state holds the latest
    observation per series and the events that the other feed could still match.
    """
    alerts = lake.journal(COINCIDENCE_ALERTS)
    checkpoint = lake.checkpoint(COINCIDENCE_ALERTS)
    observation_state = ParquetStateStore(
        lake.spark, checkpoint, _OBSERVATION_SCHEMA, "last_quotes"
    )
    event_state = ParquetStateStore(
        lake.spark, checkpoint, f"{_OBSERVATION_SCHEMA}, jump double", "open_events"
    )

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        # Null the event time of stored observations so they sort first and are not detected as events again.
        stored_observations = observation_state.before(load)
        observations = batch_df.unionByName(
            stored_observations.drop("event_time"), allowMissingColumns=True
        )
        buffered_events = event_state.before(load).withColumn("is_new", lit(False))
        with cached(
            _detect_events(observations)
            .withColumn("is_new", lit(True))
            .unionByName(buffered_events)
        ) as events:
            new_alerts = _join_coincident_events(events, within_seconds)
            latest_observations = get_last_per_key(
                batch_df.unionByName(stored_observations),
                SERIES_KEY,
                ["event_time", "value"],
            )
            observation_state.save(
                latest_observations, load, lambda: alerts.append(new_alerts, load)
            )
            event_state.save(
                _filter_unexpired_events(
                    events, observation_state.latest(), within_seconds
                ),
                load,
            )

    return start_foreach_batch(
        transform_streams(_quotes, ticks, readings), process_batch, checkpoint, trigger
    )


def _extract_heartbeats(ticks: DataFrame) -> DataFrame:
    return filter_not_null(ticks, "market_id", "event_time").select(
        "market_id", "event_time"
    )


def start_silence_alerts(
    lake: Lake,
    ticks: InputStream,
    trigger: Trigger = CONTINUOUS_TRIGGER,
    silence_seconds: int = SILENCE_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamingQuery:
    """Append an alert when a market has no ticks for more than ``silence_seconds`` of event time.

    Progress is the maximum event time across all markets; alerts wait ``lateness_seconds`` for late ticks. The
    state tracks the end of each session whose alert is not yet due. Spark's session windows would require a
    watermark, which has only millisecond precision, and would put all of a busy market's ticks in one task.
    """
    alerts = lake.journal(SILENCE_ALERTS)
    checkpoint = lake.checkpoint(SILENCE_ALERTS)
    state = ParquetStateStore(
        lake.spark,
        checkpoint,
        "market_id string, session_start timestamp, session_end timestamp",
    )

    def is_expired(sessions: DataFrame) -> Column:
        max_event_time = sessions.agg(F.max("session_end")).scalar()
        return coalesce(
            shift("session_end", silence_seconds + lateness_seconds) < max_event_time,
            lit(False),
        )

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        open_sessions = state.before(load)
        tick_intervals = batch_df.select("market_id", "event_time", "event_time").toDF(
            *open_sessions.columns
        )
        # Quarantine ticks whose own session would already have expired: they are too late to affect the result.
        late_ticks = tick_intervals.where(is_expired(open_sessions)).withColumnRenamed(
            "session_end", "event_time"
        )
        quarantine_late_ticks = partial(
            lake.journal(LATE_HEARTBEATS).append, late_ticks, load
        )
        intervals = tick_intervals.where(~is_expired(open_sessions)).union(
            open_sessions
        )
        with cached(
            merge_intervals(intervals, "market_id", silence_seconds)
        ) as sessions:
            expired_sessions = sessions.where(is_expired(sessions)).withColumnRenamed(
                "session_end", "last_seen"
            )
            new_alerts = expired_sessions.withColumn(
                "alert_time", shift("last_seen", silence_seconds)
            )
            state.save(
                sessions.where(~is_expired(sessions)),
                load,
                lambda: alerts.append(new_alerts, load),
                quarantine_late_ticks,
            )

    return start_foreach_batch(
        transform_streams(_extract_heartbeats, ticks),
        process_batch,
        checkpoint,
        trigger,
    )


@job
def stream_move_change_alerts(
    spark: SparkSession, data_dir: str, within_seconds: int = COINCIDENCE_SECONDS
) -> DataFrame:
    """Emit an alert whenever a significant price move coincides with a significant pressure change.

    Any market can pair with any location. Each pair at most ``within_seconds`` apart is written once, regardless
    of which feed lags.
    """
    landing = Landing(spark, data_dir)
    lake = Lake.scratch(spark)
    start_query = partial(start_coincidence_alerts, lake, within_seconds=within_seconds)
    replay(
        start_query,
        "event_time",
        landing.ticks.select(*_TICK_COLUMNS),
        landing.readings.select(*_READING_COLUMNS),
    )
    return lake.journal(COINCIDENCE_ALERTS).read()


@job
def stream_silence_alerts(
    spark: SparkSession, data_dir: str, silence_seconds: int = SILENCE_SECONDS
) -> DataFrame:
    """Emit an alert when a market becomes inactive, without waiting for its next tick.

    One alert is written for each gap longer than ``silence_seconds``, as soon as ticks from other markets advance
    event time past that timeout plus the allowed lateness.
    """
    lake = Lake.scratch(spark)
    start_query = partial(start_silence_alerts, lake, silence_seconds=silence_seconds)
    replay(
        start_query,
        "event_time",
        Landing(spark, data_dir).ticks.select("market_id", "event_time"),
    )
    return lake.journal(SILENCE_ALERTS).read()
