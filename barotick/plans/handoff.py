"""Export the dashboard's price and weather series as plain Parquet at stable paths for downstream tools."""

import posixpath
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from barotick.catalog import job
from barotick.defaults import LOAD_CUTOFF
from barotick.operators.enrich import split_by_ingestion_time
from barotick.operators.series import price_windows, weather_windows
from barotick.schemas import PRICE_FEED, SERIES_KEY, WEATHER_FEED
from barotick.session import run_concurrently
from barotick.sources.exports import export
from barotick.sources.landing import Landing
from barotick.sources.scratch import materialize, scratch_folder

PRICE_EXPORT = "price_windows"
WEATHER_EXPORT = "weather_windows"


def export_handoff_snapshots(
    ticks: DataFrame, readings: DataFrame, folder: str
) -> dict[str, int]:
    """Export both snapshots of the given bronze rows into ``folder``, and return their row counts by name."""
    snapshots = {
        PRICE_EXPORT: price_windows(ticks),
        WEATHER_EXPORT: weather_windows(readings).drop("reading_count"),
    }
    export_tasks = [
        partial(export, df, posixpath.join(folder, name))
        for name, df in snapshots.items()
    ]
    return dict(zip(snapshots, run_concurrently(ticks.sparkSession, *export_tasks)))


def summarize_exported_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read every Parquet file under both export paths, and summarize the rows per series."""

    def read_export(
        name: str, feed: str, series_column: str, value_column: str
    ) -> DataFrame:
        df = spark.read.parquet(posixpath.join(folder, name), recursiveFileLookup=True)
        return df.select(lit(feed), series_column, "window_ts", value_column).toDF(
            *SERIES_KEY, "window_ts", "value"
        )

    prices = read_export(PRICE_EXPORT, PRICE_FEED, "market_id", "avg_yes_price")
    combined = prices.union(
        read_export(WEATHER_EXPORT, WEATHER_FEED, "location_id", "avg_pressure")
    )
    return combined.groupBy(*SERIES_KEY).agg(
        count("*").alias("row_count"),
        F.min("window_ts").alias("first_window_ts"),
        F.max("window_ts").alias("last_window_ts"),
        F.sum("value").alias("value_sum"),
    )


@job
def dashboard_snapshot_handoff(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    cutoff: datetime = LOAD_CUTOFF,
) -> DataFrame:
    """Export the snapshots as of a cutoff, then again in full, and summarize the files after each export.

    The second export overwrites the same paths, and must leave each window exactly once with no stale data.
    """
    landing = Landing(spark, data_dir)
    folder = folder or scratch_folder(spark, "handoff")
    summaries = []
    as_of_cutoff = [
        split_by_ingestion_time(df, cutoff)[0]
        for df in (landing.ticks, landing.readings)
    ]
    for export_number, (ticks, readings) in enumerate(
        [as_of_cutoff, (landing.ticks, landing.readings)], start=1
    ):
        export_handoff_snapshots(ticks, readings, folder)
        summaries.append(
            materialize(
                summarize_exported_files(spark, folder).select(
                    lit(export_number).alias("export_number"), "*"
                )
            )
        )
    return summaries[0].union(summaries[1])
