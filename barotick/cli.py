"""Command-line interface for running jobs on landing tables and managing the data lake layers."""

import argparse
import inspect
import logging
import posixpath
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from typing import Any

from barotick.catalog import Job, get_jobs
from barotick.plans.backfill import MERGED_TICKS, MERGED_WEATHER, append_weather_files
from barotick.plans.dashboard import (
    build_dashboard_tables,
    export_snapshots,
    read_snapshots,
)
from barotick.plans.handoff import export_handoff_snapshots
from barotick.plans.history import run_backfill
from barotick.plans.maintenance import (
    RETENTION_SECONDS,
    SILVER_TABLES,
    compact_silver,
    vacuum_tables,
)
from barotick.plans.medallion import rebuild_from_silver, run_medallion
from barotick.session import build_session
from barotick.sources.lake import BRONZE_TICKS, BRONZE_WEATHER, DERIVED_TABLES, Lake
from barotick.sources.landing import Landing
from barotick.sources.loads import Load
from barotick.sources.scratch import temporary_scratch
from barotick.streaming.bronze import BRONZE_TRIGGER, run_bronze_service
from barotick.streaming.live import LIVE_STREAMS, LIVE_TRIGGER, run_live_service
from barotick.streaming.runner import AVAILABLE_NOW
from barotick.streaming.silver import run_silver_service

Command = Callable[[argparse.Namespace], None]


def _build_lake(args: argparse.Namespace) -> Lake:
    return Lake(build_session(), args.lake, checkpoint_root=args.checkpoints)


def bronze(args: argparse.Namespace) -> None:
    """Stream the tick and weather topics into the bronze tables."""
    run_bronze_service(
        _build_lake(args),
        args.tick_topic,
        args.weather_topic,
        AVAILABLE_NOW if args.once else BRONZE_TRIGGER,
    )


def backfill(args: argparse.Namespace) -> None:
    """Append JSON Lines weather history to bronze, skipping paths that are already loaded."""
    append_weather_files(
        args.files, _build_lake(args).journal(BRONZE_WEATHER), Load(args.files)
    )


def history(args: argparse.Namespace) -> None:
    """Backfill bronze with landed price and weather history, once per folder, and rebuild silver, moves and snapshots."""
    lake = _build_lake(args)
    _print_counts(run_backfill(lake, Landing(lake.spark, args.data), args.data))


def silver(args: argparse.Namespace) -> None:
    """Stream both bronze tables into silver, and compact silver once a day."""
    run_silver_service(_build_lake(args), AVAILABLE_NOW if args.once else None)


def live(args: argparse.Namespace) -> None:
    """Run streaming window aggregations, boards, alerts or incremental loads on the bronze tables."""
    run_live_service(
        _build_lake(args), args.streams, AVAILABLE_NOW if args.once else LIVE_TRIGGER
    )


def gold(args: argparse.Namespace) -> None:
    """Rebuild the gold tables and the marts from silver."""
    _print_counts(rebuild_from_silver(_build_lake(args)))


def snapshots(args: argparse.Namespace) -> None:
    """Export the two window snapshots that the dashboard reads."""
    lake = _build_lake(args)
    export_snapshots(
        lake, lake.journal(BRONZE_TICKS).read(), lake.journal(BRONZE_WEATHER).read()
    )


def handoff(args: argparse.Namespace) -> None:
    """Publish the two window snapshots as plain Parquet directories for external tools."""
    lake = _build_lake(args)
    _print_counts(
        export_handoff_snapshots(
            lake.journal(BRONZE_TICKS).read(),
            lake.journal(BRONZE_WEATHER).read(),
            args.out,
        )
    )


def dashboard(args: argparse.Namespace) -> None:
    """Write the dashboard tables for one market and location from the stored snapshots."""
    for name, df in build_dashboard_tables(
        *read_snapshots(_build_lake(args)), args.market, args.location
    ).items():
        df.write.parquet(posixpath.join(args.out, name))


def medallion(args: argparse.Namespace) -> None:
    """Ingest the available messages from both topics and rebuild all downstream layers."""
    _print_counts(run_medallion(_build_lake(args), args.tick_topic, args.weather_topic))


def maintain(args: argparse.Namespace) -> None:
    """Compact silver and report superseded files in any table that are past the retention period."""
    lake = _build_lake(args)
    compact_silver(lake)
    streaming_specs = [
        spec
        for stream in LIVE_STREAMS.values()
        for spec in (*stream.appends, *stream.merges)
    ]
    specs = (
        *SILVER_TABLES.values(),
        *DERIVED_TABLES,
        MERGED_TICKS,
        MERGED_WEATHER,
        *streaming_specs,
    )
    file_status_df = vacuum_tables(
        lake, {spec.name: spec for spec in specs}, args.retention_seconds
    )
    file_status_df.groupBy("table_name", "status").count().orderBy(
        "table_name", "status"
    ).show(4 * len(specs), truncate=False)
    if args.expired_list:
        file_status_df.where("status = 'expired'").select("path").write.text(
            args.expired_list
        )


def run(args: argparse.Namespace) -> None:
    """Run one job on a directory of landing tables."""
    job_func = get_jobs()[args.job]
    result_df = job_func(
        build_session(),
        args.data,
        **{name: getattr(args, name) for name in _get_optional_parameters(job_func)},
    )
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show()


def _print_counts(counts: dict[str, int]) -> None:
    for name, count in counts.items():
        print(f"{name}\t{count}")


def _get_doc_summary(func: Callable[..., Any]) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _get_optional_parameters(job_func: Job) -> dict[str, Any]:
    """Return a job's optional parameters and their defaults."""
    parameters = inspect.signature(job_func).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _instant(text: str) -> datetime:
    value = datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def _add_job_parsers(parser: argparse.ArgumentParser) -> None:
    converters = {int: int, float: float, datetime: _instant}
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job_func in get_jobs().items():
        job_parser = subparsers.add_parser(
            name, help=_get_doc_summary(job_func), description=inspect.getdoc(job_func)
        )
        job_parser.add_argument(
            "--data",
            required=True,
            help="folder of the landed tables, or the root of a lake",
        )
        job_parser.add_argument(
            "--out",
            help="new folder for the result; without it, the first rows are shown",
        )
        for parameter, default in _get_optional_parameters(job_func).items():
            option = f"--{parameter.replace('_', '-')}"
            job_parser.add_argument(
                option,
                type=converters.get(type(default), str),
                default=default,
                help="default: %(default)s",
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="barotick", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    command_parsers: dict[Command, argparse.ArgumentParser] = {}
    lake_commands = (
        bronze,
        backfill,
        history,
        silver,
        live,
        gold,
        snapshots,
        handoff,
        dashboard,
        medallion,
        maintain,
    )
    for command in (run, *lake_commands):
        command_parsers[command] = subparsers.add_parser(
            command.__name__,
            help=_get_doc_summary(command),
            description=command.__doc__,
        )
        command_parsers[command].set_defaults(command=command)

    _add_job_parsers(command_parsers.pop(run))
    for subparser in command_parsers.values():
        subparser.add_argument(
            "--lake", required=True, help="storage root of the tables"
        )
        subparser.add_argument(
            "--checkpoints",
            help="folder of the stream checkpoints; default: inside the lake",
        )
    for command in (bronze, medallion):
        for topic_option in ("--tick-topic", "--weather-topic"):
            command_parsers[command].add_argument(
                topic_option,
                required=True,
                help="kafka://servers/topic, or Parquet messages",
            )
    for command in (bronze, silver, live):
        command_parsers[command].add_argument(
            "--once", action="store_true", help="take in what is there, then stop"
        )
    command_parsers[live].add_argument(
        "streams", nargs="+", choices=LIVE_STREAMS, metavar="STREAM", help="%(choices)s"
    )
    command_parsers[backfill].add_argument(
        "--files", required=True, help="a JSON Lines file, or a folder of them"
    )
    command_parsers[history].add_argument(
        "--data", required=True, help="folder of the landed history tables"
    )
    command_parsers[handoff].add_argument(
        "--out", required=True, help="folder in which the two exports keep their names"
    )
    command_parsers[dashboard].add_argument(
        "--market", required=True, help="id of the market"
    )
    command_parsers[dashboard].add_argument(
        "--location", required=True, help="id of the location"
    )
    command_parsers[dashboard].add_argument(
        "--out", required=True, help="new folder for the tables"
    )
    command_parsers[maintain].add_argument(
        "--retention-seconds", type=float, default=RETENTION_SECONDS
    )
    command_parsers[maintain].add_argument(
        "--expired-list", help="new folder for the paths that are safe to remove"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("barotick").setLevel(logging.INFO)
    with temporary_scratch(build_session()):
        args.command(args)
