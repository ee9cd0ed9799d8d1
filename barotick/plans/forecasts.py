"""Weather feed analysis: pressure changes, forecast errors and comparison with the archive."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    avg,
    col,
    count,
    element_at,
    explode,
    explode_outer,
    inline,
    lead,
    lit,
    max_by,
    reverse,
    sequence,
    size,
    struct,
    transform,
    when,
)

from barotick.catalog import job
from barotick.defaults import CHANGE_THRESHOLD_HPA
from barotick.functions.payloads import (
    TOKEN_TYPE,
    as_object,
    as_text,
    as_type,
    get_field,
    build_object_schema,
)
from barotick.functions.times import (
    MINUTE_SECONDS,
    WINDOW_SECONDS,
    parse_iso_timestamp,
    floor_to_window,
)
from barotick.operators.enrich import filter_not_null, pressure_changes
from barotick.operators.joins import size_aware_join
from barotick.operators.ordered import with_previous
from barotick.operators.series import unpivot_measures, pressure_series, weather_windows
from barotick.plans.backfill import parse_weather_archive
from barotick.plans.publish import HTTP_FIRST_ERROR, with_minutely_forecasts
from barotick.sources.landing import Landing
from barotick.sources.scratch import materialize

MAX_INTERPOLATED_WINDOWS = 3
PRESSURE_READING_COLUMNS = ("location_id", "event_time", "pressure_sea_level")


def compute_provider_bias(archive: DataFrame, live: DataFrame) -> DataFrame:
    """Compute the bias and absolute error of archive versus live window means, per location and measure."""
    difference = col("archived") - col("live")
    join_inputs = unpivot_measures(
        weather_windows(archive), "archived"
    ), unpivot_measures(weather_windows(live), "live")
    return (
        size_aware_join(*join_inputs, ["window_ts", "location_id", "measure"])
        .groupBy("location_id", "measure")
        .agg(
            count("*").alias("window_count"),
            avg(difference).alias("bias"),
            avg(F.abs(difference)).alias("mean_abs_error"),
            F.max(F.abs(difference)).alias("max_abs_error"),
        )
    )


def interpolate_gaps(
    pressures: DataFrame, max_windows: int = MAX_INTERPOLATED_WINDOWS
) -> DataFrame:
    """Linearly interpolate gaps of up to ``max_windows`` in a pressure series, leaving longer gaps unfilled."""
    window_spec = Window.partitionBy("location_id").orderBy("window_ts")
    pressure = col("avg_pressure")
    distance = col("distance")
    step = col("step")
    deltas_to_next = {
        "distance": (
            (lead("window_ts").over(window_spec) - col("window_ts")) / WINDOW_SECONDS
        ).cast("bigint"),
        "rise": lead(pressure).over(window_spec) - pressure,
    }
    windows_to_fill = when(distance - 1 <= max_windows, distance - 1).otherwise(0)
    return (
        pressures.withColumns(deltas_to_next)
        .withColumn("step", explode(sequence(lit(0), windows_to_fill)))
        .select(
            "location_id",
            (col("window_ts") + step * WINDOW_SECONDS).alias("window_ts"),
            when(step == 0, pressure)
            .otherwise(pressure + col("rise") * step / distance)
            .alias("avg_pressure"),
            (step > 0).alias("interpolated"),
        )
    )


def _forecast_entries() -> Column:
    """Parse each ``minutely`` token into its ``time`` and ``forecast`` pressure. Unparseable fields are null."""
    schema = build_object_schema(
        {"time": TOKEN_TYPE, "values": build_object_schema(["pressureSeaLevel"])}
    )
    return transform(
        transform("minutely", lambda token: as_object(token, schema)),
        lambda entry: struct(
            parse_iso_timestamp(as_text(get_field(entry, "time"))).alias("time"),
            as_type(
                get_field(get_field(entry, "values"), "pressureSeaLevel"), "double"
            ).alias("forecast"),
        ),
    )


def extract_pressure_forecasts(responses: DataFrame) -> DataFrame:
    """Extract the per-minute ``forecast`` pressure and its horizon from successful responses."""
    successful_responses = with_minutely_forecasts(
        responses.where(col("http_status") < HTTP_FIRST_ERROR)
    )
    # Emit the values from a generator so that downstream filters don't parse them again.
    forecasts = successful_responses.select(
        "location_id", "polled_at", inline(_forecast_entries())
    )
    minute = floor_to_window("time", MINUTE_SECONDS)
    horizon = (
        (minute - floor_to_window("polled_at", MINUTE_SECONDS)) / MINUTE_SECONDS
    ).cast("bigint")
    return filter_not_null(forecasts, "time", "forecast").select(
        "location_id",
        minute.alias("minute"),
        horizon.alias("horizon_minutes"),
        "forecast",
    )


def compute_forecast_revisions(polls: DataFrame) -> DataFrame:
    """For each poll with a forecast, compute the pressure revisions since the location's previous poll.

    Each poll stays a single row with its minutes in an array. Only the poll timestamps are sorted, and each poll is
    then joined to its predecessor on a unique key, so a frequently polled location doesn't cause task skew.
    """
    poll_key = ["location_id", "polled_at"]
    valid_entries = F.filter(
        _forecast_entries(),
        lambda entry: entry["time"].isNotNull() & entry["forecast"].isNotNull(),
    )
    responses = with_minutely_forecasts(
        polls.where(col("http_status") < HTTP_FIRST_ERROR)
    )
    # Reverse the array so that array_position finds the last forecast for a duplicated minute.
    responses = responses.select(
        *poll_key,
        "response_id",
        explode(array(reverse(valid_entries))).alias("entries"),
    )
    minutes = transform(
        "entries.time", lambda time: floor_to_window(time, MINUTE_SECONDS)
    )
    poll = struct(
        "response_id",
        minutes.alias("minutes"),
        col("entries.forecast").alias("pressures"),
    )
    deduped = (
        responses.where(size("entries") > 0)
        .groupBy(*poll_key)
        .agg(max_by(poll, "response_id").alias("poll"))
    )
    deduped = materialize(deduped)

    poll_times = with_previous(
        deduped.select(*poll_key),
        ["location_id"],
        ["polled_at"],
        {"prev_polled_at": "polled_at"},
    )
    previous_polls = deduped.toDF("location_id", "prev_polled_at", "previous")
    poll_pairs = poll_times.join(deduped, poll_key).join(
        previous_polls, ["location_id", "prev_polled_at"], "left"
    )

    def lookup_pressure(poll_column: str, minute: Column) -> Column:
        return element_at(
            f"{poll_column}.pressures",
            array_position(f"{poll_column}.minutes", minute).cast("int"),
        )

    shared_minutes = array_intersect("poll.minutes", "previous.minutes")
    revisions = transform(
        shared_minutes,
        lambda minute: lookup_pressure("poll", minute)
        - lookup_pressure("previous", minute),
    )
    return (
        poll_pairs.select(
            "poll.response_id",
            *poll_key,
            "prev_polled_at",
            explode_outer(revisions).alias("revision"),
        )
        .groupBy("response_id", *poll_key, "prev_polled_at")
        .agg(
            count("revision").alias("shared_minutes"),
            avg("revision").alias("mean_revision"),
            avg(F.abs("revision")).alias("mean_abs_revision"),
            F.max(F.abs("revision")).alias("max_abs_revision"),
        )
    )


def compute_errors_by_horizon(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Compare ``extract_pressure_forecasts`` output with each minute's reported pressure, per location and horizon."""
    actuals = (
        filter_not_null(readings, *PRESSURE_READING_COLUMNS)
        .groupBy(
            "location_id", floor_to_window("event_time", MINUTE_SECONDS).alias("minute")
        )
        .agg(avg("pressure_sea_level").alias("actual"))
    )
    error = col("forecast") - col("actual")
    return (
        size_aware_join(forecasts, actuals, ["location_id", "minute"])
        .groupBy("location_id", "horizon_minutes")
        .agg(
            count("*").alias("forecast_count"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mean_abs_error"),
        )
    )


@job
def forecast_changes(
    spark: SparkSession, data_dir: str, threshold: float = CHANGE_THRESHOLD_HPA
) -> DataFrame:
    """List significant pressure changes, the weather events against which price moves are timed.

    A change is significant when a reading differs by more than ``threshold`` hPa from the location's previous
    reading in event-time order.
    """
    return pressure_changes(Landing(spark, data_dir).readings, threshold)


@job
def archive_live_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the archive provider's bias relative to the live feed, before the two sources are combined.

    Compares the 30-minute means present in both sources, per location and measure. A positive ``bias`` means that
    the archive values are higher.
    """
    landing = Landing(spark, data_dir)
    return compute_provider_bias(
        parse_weather_archive(landing.read("weather_archive")), landing.readings
    )


@job
def weather_windows_interpolated(
    spark: SparkSession, data_dir: str, max_windows: int = MAX_INTERPOLATED_WINDOWS
) -> DataFrame:
    """Resample the hourly archive and the live readings into one regular pressure series per location.

    Gaps of up to ``max_windows`` 30-minute windows are linearly interpolated and flagged as ``interpolated``. Longer
    gaps are treated as outages and left unfilled.
    """
    landing = Landing(spark, data_dir)
    combined = landing.readings.unionByName(
        parse_weather_archive(landing.read("weather_archive")), allowMissingColumns=True
    )
    return interpolate_gaps(pressure_series(weather_windows(combined)), max_windows)


@job
def forecast_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how pressure forecast error grows with each minute of forecast horizon.

    Ingestion keeps only a forecast's current minute. This job compares every forecast minute with the pressure later
    reported for it, per location and horizon.
    """
    landing = Landing(spark, data_dir)
    return compute_errors_by_horizon(
        extract_pressure_forecasts(landing.read("forecast_responses")), landing.readings
    )


@job
def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each poll revised the pressure forecast, the new information a market could react to.

    Each poll is compared with the location's previous poll on their overlapping minutes. Duplicates are resolved by
    keeping the last ingested response per location and poll time, and the last listed forecast per minute.
    """
    return compute_forecast_revisions(Landing(spark, data_dir).read("forecast_polls"))
