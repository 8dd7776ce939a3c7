"""CLI commands for the batch modes and the nightly run."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from studylake.cli import options
from studylake.cli.options import (
    CommandRegistry,
    destination_from_args,
    schema_from_args,
)
from studylake.plans.features.accesses import CATEGORY, USER
from studylake.plans.loads.batch import run_batch
from studylake.plans.loads.nightly import run_nightly
from studylake.sources.landing import ExportFolder


def add_commands(commands: CommandRegistry) -> None:
    etl = commands.add(
        "etl", _run_etl, _add_source_arguments, options.schema, options.database
    )
    etl.add_argument(
        "--whole-files", action="store_true", help="one array per file, not per line"
    )
    etl.add_argument(
        "--lake-root", help="the folder under which to store the load's report"
    )

    datalake = commands.add(
        "datalake",
        _run_datalake,
        _add_source_arguments,
        options.schema,
        options.lake_root,
    )
    datalake.add_argument("--load-id", help="a name that makes the load safe to repeat")

    snapshot_options = (options.lake_root, options.run_date, options.file_limit)
    pivot = commands.add("pivot", _run_pivot, _add_source_arguments, *snapshot_options)
    pivot.add_argument("--user-column", default=USER)
    pivot.add_argument("--category-column", default=CATEGORY)

    nightly = commands.add("nightly", _run_nightly, *snapshot_options, options.database)
    nightly.add_argument(
        "--exports", required=True, help="holds dataset=NAME/export_date=DATE"
    )
    nightly.add_argument("--clicks", required=True, help="the night's click files")


def _add_source_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("source", help="the file or folder to read")
    parser.add_argument("name", help="the name of the table, lake or snapshot to write")


def _run_etl(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a database table with records from JSON array files."""
    _run_batch_mode(
        spark, args, schema=schema_from_args(args), whole_files=args.whole_files
    )


def _run_datalake(spark: SparkSession, args: Namespace) -> None:
    """Append JSON Lines files to a date-partitioned lake."""
    _run_batch_mode(spark, args, schema=schema_from_args(args), load_id=args.load_id)


def _run_pivot(spark: SparkSession, args: Namespace) -> None:
    """Pivot a lake's event counts by user and page category into a dated snapshot."""
    columns = {"user_column": args.user_column, "category_column": args.category_column}
    _run_batch_mode(spark, args, **columns, max_files=args.max_files)


def _run_nightly(spark: SparkSession, args: Namespace) -> None:
    """Load the five exported tables and the click events, then build the feature snapshot."""
    exports = ExportFolder(spark, args.exports)
    run_nightly(
        exports, args.clicks, destination_from_args(spark, args), args.max_files
    )


def _run_batch_mode(spark: SparkSession, args: Namespace, **settings: object) -> None:
    run_batch(
        args.command,
        args.source,
        args.name,
        destination_from_args(spark, args),
        **settings
    )
