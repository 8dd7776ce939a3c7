"""Shared CLI options and helpers that build objects from parsed arguments."""

import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from studylake import feeds
from studylake.functions.times import TIME_FORMAT
from studylake.operators.records import DeclaredSchema
from studylake.plans.features.accesses import SNAPSHOT_FILES
from studylake.plans.loads.batch import Destination
from studylake.sources.database import JdbcDatabase

# Use the standard PostgreSQL environment variables to keep passwords off the command line.
_CREDENTIAL_ENV_VARS = {"user": "PGUSER", "password": "PGPASSWORD"}


class CommandRegistry:
    """Registry of argparse subcommands. Each handler's docstring is used as its help text."""

    def __init__(self, parser: ArgumentParser) -> None:
        self._subparsers = parser.add_subparsers(dest="command", required=True)

    def add(
        self,
        name: str,
        run: Callable,
        *shared_options: Callable[[ArgumentParser], None],
        needs_spark: bool = True,
    ) -> ArgumentParser:
        parser = self._subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        parser.set_defaults(run=run, needs_spark=needs_spark)
        for add_options in shared_options:
            add_options(parser)
        return parser


def schema(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--schema", help="a JSON object from column to type name")
    group.add_argument(
        "--feed", choices=feeds.ALL_FEEDS, help="one of the site's declared feeds"
    )
    parser.add_argument("--date-column", help="the column to parse as a time")
    parser.add_argument(
        "--date-format", default=TIME_FORMAT, help="its Spark datetime pattern"
    )


def database(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--jdbc-url", help="the database; log in with PGUSER and PGPASSWORD"
    )
    parser.add_argument("--db-schema", default=JdbcDatabase.schema)
    parser.add_argument("--connections", type=int, default=JdbcDatabase.connections)


def lake_root(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lake-root", required=True, help="the folder of all lakes and snapshots"
    )


def run_date(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-date", type=date.fromisoformat, help="by default today in UTC"
    )


def file_limit(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--max-files",
        type=lambda text: int(text) or None,
        default=SNAPSHOT_FILES,
        help="the most files in a snapshot; with 0 their number follows its size",
    )


def add_key_value_option(parser: ArgumentParser, flag: str, description: str) -> None:
    """Add a repeatable ``KEY=VALUE`` option that is parsed into a list of key-value pairs."""
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=description,
    )


def schema_from_args(args: Namespace) -> DeclaredSchema:
    if args.schema:
        return DeclaredSchema.from_json(args.schema, args.date_column, args.date_format)
    feed_schema = feeds.ALL_FEEDS[args.feed]
    date_column = args.date_column or feed_schema.date_column
    return replace(feed_schema, date_column=date_column, date_format=args.date_format)


def destination_from_args(spark: SparkSession, args: Namespace) -> Destination:
    arg_values = vars(args)
    db = None
    if arg_values.get("jdbc_url"):
        credentials = {
            key: os.environ[name]
            for key, name in _CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        db = JdbcDatabase(
            spark, args.jdbc_url, args.db_schema, credentials, args.connections
        )
    effective_run_date = arg_values.get("run_date") or datetime.now(UTC).date()
    return Destination(spark, effective_run_date, arg_values.get("lake_root"), db)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value
