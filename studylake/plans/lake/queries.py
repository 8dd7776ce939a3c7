"""Data lake jobs that run on a directory of input tables. Each uses its own temporary lake."""

import json
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from studylake import feeds
from studylake.functions.times import DATE_PARTS, add_date_parts
from studylake.operators.profiling import profile_columns
from studylake.operators.records import drop_blank_lines, parse_and_rename_records
from studylake.plans.lake import counts, upkeep
from studylake.plans.loads.batch import Destination, run_batch
from studylake.plans.loads.changes import find_removed_students
from studylake.sources.lake import Lake
from studylake.sources.landing import restore_lines
from studylake.sources.tables import LATEST_RUN_DATE, read_table, read_tables
from studylake.workspace import new_temp_path

_EVENT_SUMMARY = ("event_uuid", "event_at", "user_key", "page_category")

# Two versions of the click schema. The earlier one predates campaign tracking; the later one drops
# carrier and widens clv_total to double to include cents.
EARLIER_CLICK_FIELDS = json.dumps(
    {
        name: dtype
        for name, dtype in feeds.CLICKS.types.items()
        if name != "marketing_campaign"
    }
)
LATER_CLICK_FIELDS = json.dumps(
    {name: dtype for name, dtype in feeds.CLICKS.types.items() if name != "carrier"}
    | {"clv_total": "double"}
)


def ingest_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest click files into an empty lake, using JSON keys as column names, and read it back."""
    schema = replace(feeds.CLICKS, stored_names={})
    temp_dir = new_temp_path(spark, "ingest")
    restore_lines(read_table(spark, sf_dir, "event_lines"), f"{temp_dir}/clicks")
    destination = Destination(spark, LATEST_RUN_DATE, f"{temp_dir}/lake")
    run_batch("datalake", f"{temp_dir}/clicks", "events", destination, schema=schema)
    return destination.lake("events", schema).read()


def evolve_lake_schema(
    spark: SparkSession,
    sf_dir: str,
    earlier: str = EARLIER_CLICK_FIELDS,
    later: str = LATER_CLICK_FIELDS,
) -> DataFrame:
    """Append clicks with an evolved schema and compute daily aggregates across both versions."""
    old_schema, new_schema = (
        replace(feeds.CLICKS, types=json.loads(fields)) for fields in (earlier, later)
    )
    lake = replace(_new_lake(spark), schema=old_schema)
    events, lines = read_tables(spark, sf_dir, "page_events", "event_lines")
    lake.append(events.select(old_schema.stored_type.names))
    replace(lake, schema=new_schema).append(
        parse_and_rename_records(drop_blank_lines(lines), new_schema)
    )

    lake_df = add_date_parts(
        spark.read.parquet(lake.path).drop(*DATE_PARTS), "event_at"
    )
    return lake_df.groupBy(*DATE_PARTS).agg(
        count(lit(1)).alias("row_count"),
        count("marketing_campaign").alias("with_campaign"),
        count("carrier").alias("with_carrier"),
        F.sum("clv_total").alias("clv_sum"),
    )


def erase_removed_students(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Erase the clicks of students missing from the latest export and return daily counts."""
    removed_df = find_removed_students(
        *read_tables(spark, sf_dir, "students", "account_export")
    )
    return upkeep.erase_students(_build_populated_lake(spark, sf_dir), removed_df)


def dedupe_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write deduplicated events to a new lake, with each event's occurrence count in ``copies``."""
    lake = replace(_new_lake(spark), extra_columns="copies bigint")
    lake.append(upkeep.deduplicate_events(read_table(spark, sf_dir, "page_events")))
    return lake.read().select(*_EVENT_SUMMARY, "copies")


def lake_date_range_counts(
    spark: SparkSession,
    sf_dir: str,
    first_day: date = date(2023, 12, 29),
    last_day: date = date(2024, 1, 4),
) -> DataFrame:
    """Count accesses and users by day and page category, pruning partitions outside the range."""
    events = _build_populated_lake(spark, sf_dir).read_range(first_day, last_day)
    return counts.count_by_day_and_category(events)


def event_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile every click column to detect empty fields, skew and oversized values."""
    return profile_columns(read_table(spark, sf_dir, "page_events"))


def _new_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_temp_path(spark, "events"), feeds.CLICKS)


def _build_populated_lake(spark: SparkSession, sf_dir: str) -> Lake:
    lake = _new_lake(spark)
    lake.append(read_table(spark, sf_dir, "page_events"))
    return lake
