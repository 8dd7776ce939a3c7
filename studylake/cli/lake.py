"""CLI commands that operate on an existing data lake."""

from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import SparkSession

from studylake import feeds
from studylake.cli import options
from studylake.cli.options import CommandRegistry, schema_from_args
from studylake.plans.features.accesses import FEATURE_TABLE_NAME, backfill
from studylake.plans.lake.compaction import TARGET_FILE_BYTES, compact
from studylake.plans.lake.ingest import (
    load_with_quarantine,
    merge_new_events,
    reload_days,
)
from studylake.plans.lake.repair import TIME_FORMATS, replay_quarantine
from studylake.plans.lake.upkeep import erase_students
from studylake.plans.loads.changes import find_removed_students
from studylake.sources.files import read_lines
from studylake.sources.lake import Lake
from studylake.sources.snapshots import SnapshotStore
from studylake.sources.tables import read_tables

_ARCHIVED_CLICKS_HELP = "Parquet lines with line_id, received_at, file_name and payload"


def add_commands(commands: CommandRegistry) -> None:
    screen = commands.add("screen", _run_screen, _add_lake_argument)
    screen.add_argument("lines", help=_ARCHIVED_CLICKS_HELP)
    screen.add_argument(
        "--quarantine", required=True, help="the folder for faulty lines"
    )
    screen.add_argument(
        "--load-id", required=True, help="a name that makes it safe to repeat"
    )

    repair = commands.add("repair", _run_repair, _add_lake_argument)
    repair.add_argument("quarantine", help="the folder of one load's faulty lines")
    repair.add_argument(
        "--time-formats", nargs="+", default=TIME_FORMATS, help="those to accept"
    )

    commands.add("merge", _run_merge, _add_lake_argument).add_argument(
        "lines", help=_ARCHIVED_CLICKS_HELP
    )

    reload = commands.add("reload", _run_reload, _add_lake_argument, options.schema)
    reload.add_argument("source", help="the file or folder of JSON lines")
    reload.add_argument("--first-day", type=date.fromisoformat, required=True)
    reload.add_argument("--last-day", type=date.fromisoformat, required=True)

    erase = commands.add("erase", _run_erase, _add_lake_argument)
    erase.add_argument(
        "tables", help="the folder that holds students and account_export"
    )

    compaction = commands.add(
        "compact", _run_compact, _add_lake_argument, options.schema
    )
    compaction.add_argument("--target-file-bytes", type=int, default=TARGET_FILE_BYTES)

    backfill_parser = commands.add(
        "backfill",
        _run_backfill,
        _add_lake_argument,
        options.lake_root,
        options.file_limit,
    )
    backfill_parser.add_argument("run_dates", type=date.fromisoformat, nargs="+")


def _add_lake_argument(parser: ArgumentParser) -> None:
    parser.add_argument("lake", help="the lake's folder")


def _run_screen(spark: SparkSession, args: Namespace) -> None:
    """Append valid click records and quarantine invalid ones with a rejection reason."""
    lines_df = spark.read.parquet(args.lines)
    load_with_quarantine(
        lines_df, _get_click_lake(spark, args), args.quarantine, args.load_id
    )


def _run_repair(spark: SparkSession, args: Namespace) -> None:
    """Replay repairable quarantined records into the lake."""
    replay_quarantine(_get_click_lake(spark, args), args.quarantine, args.time_formats)


def _run_merge(spark: SparkSession, args: Namespace) -> None:
    """Insert clicks whose event ID is not already in the lake."""
    merge_new_events(spark.read.parquet(args.lines), _get_click_lake(spark, args))


def _run_reload(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a range of date partitions with the source records in that range."""
    lake = Lake(spark, args.lake, schema_from_args(args))
    reload_days(read_lines(spark, args.source), lake, args.first_day, args.last_day)


def _run_erase(spark: SparkSession, args: Namespace) -> None:
    """Delete click events for students missing from the latest export."""
    removed_df = find_removed_students(
        *read_tables(spark, args.tables, "students", "account_export")
    )
    erase_students(_get_click_lake(spark, args), removed_df)


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a lake's small files into larger ones."""
    compact(Lake(spark, args.lake, schema_from_args(args)), args.target_file_bytes)


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill feature snapshots for past run dates."""
    snapshots = SnapshotStore(spark, args.lake_root, FEATURE_TABLE_NAME)
    backfill(
        _get_click_lake(spark, args).read(), snapshots, args.run_dates, args.max_files
    )


def _get_click_lake(spark: SparkSession, args: Namespace) -> Lake:
    lake = Lake(spark, args.lake, feeds.CLICKS)
    lake.require_declared_columns()
    return lake
