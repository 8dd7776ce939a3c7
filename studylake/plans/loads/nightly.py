"""Nightly pipeline: load the five tables, append the clicks, then build the feature snapshot."""

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from studylake import feeds
from studylake.operators.combine import create_empty_df, union_all
from studylake.plans.features.accesses import FEATURE_TABLE_NAME, SNAPSHOT_FILES, TOTAL
from studylake.plans.loads.batch import Destination, ExportRejectedError, run_batch
from studylake.session import run_concurrently
from studylake.sources.landing import ExportFolder

log = logging.getLogger(__name__)

CLICK_LAKE = "events"


def load_newest_export(
    exports: ExportFolder, table: str, destination: Destination
) -> date | None:
    """Overwrite a table with its latest valid export and return that export's date.

    Rejected exports are logged and skipped. If all are rejected, the table is left unchanged, or
    created empty if it does not exist.
    """
    schema = feeds.EXPORTS[table]
    for export_date in reversed(exports.dates(table)):
        source_path = exports.export_path(table, export_date)
        try:
            run_batch("etl", source_path, table, destination, schema=schema)
        except ExportRejectedError as error:
            log.error("%s", error)
        else:
            return export_date
    if not destination.tables().has(table):
        destination.tables().replace(
            table, create_empty_df(destination.spark, schema.row_type), 0
        )
    return None


def refresh_tables(
    exports: ExportFolder, tables: Iterable[str], destination: Destination
) -> None:
    """Run :func:`load_newest_export` for several tables concurrently."""
    run_concurrently(
        destination.spark,
        lambda table: load_newest_export(exports, table, destination),
        tables,
    )


def run_nightly(
    exports: ExportFolder,
    clicks_path: str,
    destination: Destination,
    max_files: int | None = SNAPSHOT_FILES,
) -> None:
    """Run all stages for the destination's run date. Any error except a rejected export is fatal.

    To resume a failed run, rerun it with the same run date: the tables and snapshot are
    overwritten, and clicks are appended only once per run date. If new click files have arrived
    since that append, the run fails to avoid losing them; load those in ``datalake`` mode.
    """
    refresh_tables(exports, ["students", *feeds.CATALOG_EXPORTS], destination)
    load_newest_export(exports, "subscriptions", destination)
    click_schema = feeds.CLICKS
    load_id = f"nightly-{destination.run_date}"
    run_batch(
        "datalake",
        clicks_path,
        CLICK_LAKE,
        destination,
        schema=click_schema,
        load_id=load_id,
    )
    lake = destination.lake(CLICK_LAKE, click_schema)
    run_batch(
        "pivot",
        lake.path,
        FEATURE_TABLE_NAME,
        destination,
        schema=click_schema,
        max_files=max_files,
    )


def count_outputs(destination: Destination) -> DataFrame:
    """Return the row count of each nightly output, and the feature snapshot's total accesses."""

    def summarize_output(name: str, df: DataFrame) -> DataFrame:
        total_accesses = (
            zeroifnull(F.sum(TOTAL)) if name == FEATURE_TABLE_NAME else lit(None)
        )
        return df.agg(
            lit(name).alias("output_name"),
            count(lit(1)).alias("row_count"),
            total_accesses.cast("bigint").alias("total_accesses"),
        )

    outputs = {table: destination.tables().read(table) for table in feeds.EXPORTS}
    outputs[CLICK_LAKE] = destination.lake(CLICK_LAKE, feeds.CLICKS).read()
    outputs[FEATURE_TABLE_NAME] = destination.snapshots(FEATURE_TABLE_NAME).read(
        destination.run_date
    )
    return union_all(summarize_output(name, df) for name, df in outputs.items())
