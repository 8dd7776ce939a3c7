"""Entry points that run loads on a table directory. Each writes to a new directory or database."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from studylake import feeds
from studylake.functions.columns import column
from studylake.functions.times import add_date_parts, parse_time
from studylake.operators.combine import union_all
from studylake.operators.records import DeclaredSchema, drop_blank_lines, parse_records
from studylake.plans.loads import changes, nightly
from studylake.plans.loads.batch import Destination
from studylake.plans.loads.drift import count_undeclared_fields, field_drift
from studylake.plans.loads.exports import audit_exports, filter_datasets
from studylake.plans.loads.stored import restore_database
from studylake.session import run_jobs_concurrently
from studylake.sources.database import Database, new_database
from studylake.sources.landing import ExportFolder, restore_lines
from studylake.sources.snapshots import SnapshotStore
from studylake.sources.tables import LATEST_RUN_DATE, read_table, read_tables
from studylake.workspace import new_temp_path

CLICK_SAMPLE_FIELDS = """{
    "uuid": "String", "nth": "INTEGER", "clv_total": "double", "device_new": "Boolean",
    "at": "timestamp", "os_ver": "string", "score": "double"
}"""

_STREAMED_FEEDS = {
    "clicks": ("event_lines", feeds.CLICKS),
    "sessions": ("session_lines", feeds.SESSIONS),
    "follows": ("follow_lines", feeds.FOLLOWS),
}


def load_catalog_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reload universities, courses and subjects from their exports and return the stored rows."""
    database = _load_tables(
        read_table(spark, sf_dir, "catalog_export"), *feeds.CATALOG_EXPORTS
    )
    return union_all(
        database.read(table).select(lit(table).alias("table_name"), "*")
        for table in feeds.CATALOG_EXPORTS
    )


def load_students(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reload the students table from its latest valid export and return the stored rows."""
    return _load_tables(read_table(spark, sf_dir, "account_export"), "students").read(
        "students"
    )


def load_subscriptions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reload the subscriptions table from its latest valid export and return the stored rows."""
    return _load_tables(
        read_table(spark, sf_dir, "account_export"), "subscriptions"
    ).read("subscriptions")


def nightly_refresh(
    spark: SparkSession, sf_dir: str, run_date: date = LATEST_RUN_DATE
) -> DataFrame:
    """Run the nightly pipeline on top of the stored clicks and count rows in its seven outputs."""
    work_dir = new_temp_path(spark, "nightly")
    destination = Destination(spark, run_date, f"{work_dir}/lake", new_database(spark))
    exports = ExportFolder(spark, f"{work_dir}/exports")
    catalog_lines, account_lines = read_tables(
        spark, sf_dir, "catalog_export", "account_export"
    )
    export_lines = filter_datasets(catalog_lines, feeds.CATALOG_EXPORTS).union(
        filter_datasets(account_lines, feeds.ACCOUNT_EXPORTS)
    )
    clicks, click_lines = read_tables(spark, sf_dir, "page_events", "event_lines")
    run_jobs_concurrently(
        spark,
        lambda: destination.lake(nightly.CLICK_LAKE, feeds.CLICKS).append(clicks),
        lambda: exports.restore(export_lines),
        lambda: restore_lines(click_lines, f"{work_dir}/clicks"),
    )
    nightly.run_nightly(exports, f"{work_dir}/clicks", destination, max_files=None)
    return nightly.count_outputs(destination)


def export_load_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each export's size, whether it passes validation, and whether it is current."""
    sources = {
        # All catalogs share one schema. Account fields are all strings, so any object is valid.
        "catalog_export": (read_table(spark, sf_dir, "catalog_export"), feeds.COURSES),
        "account_export": (read_table(spark, sf_dir, "account_export"), feeds.STUDENTS),
    }
    return audit_exports(sources, new_temp_path(spark, "bad-export-lines"))


def upsert_students(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the latest accepted export into the stored students and return the change set."""
    stored_df, export_lines = read_tables(spark, sf_dir, "students", "account_export")
    destination = Destination(spark, LATEST_RUN_DATE, new_temp_path(spark, "lake"))
    return changes.upsert_students(stored_df, export_lines, destination)


def student_course_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each student's university and course by export date."""
    history_store = SnapshotStore(
        spark, new_temp_path(spark, "lake"), "student_course_history"
    )
    return changes.update_course_history(
        read_table(spark, sf_dir, "account_export"), history_store
    )


def read_with_declared_schema(
    spark: SparkSession, sf_dir: str, schema_json: str = CLICK_SAMPLE_FIELDS
) -> DataFrame:
    """Parse non-blank click lines using a JSON object that maps column names to type names."""
    lines = drop_blank_lines(read_table(spark, sf_dir, "event_lines"))
    return parse_records(lines, DeclaredSchema.from_json(schema_json), keep=["line_id"])


def undeclared_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the JSON keys in the three feeds that their declared schemas silently drop."""
    return union_all(
        count_undeclared_fields(read_table(spark, sf_dir, table), schema).select(
            lit(feed).alias("feed"), "*"
        )
        for feed, (table, schema) in _STREAMED_FEEDS.items()
    )


def feed_schema_drift(
    spark: SparkSession, sf_dir: str, threshold: float = 0.02
) -> DataFrame:
    """Report daily missing and mistyped counts for each feed's declared fields, and flag drift."""
    report = union_all(
        field_drift(read_table(spark, sf_dir, table), schema, threshold).select(
            lit(feed).alias("feed"), "*"
        )
        for feed, (table, schema) in _STREAMED_FEEDS.items()
    )
    return SnapshotStore(spark, new_temp_path(spark, "lake"), "field_drift").write(
        report, LATEST_RUN_DATE
    )


def parse_times_with_fraction(
    spark: SparkSession,
    sf_dir: str,
    date_column: str = "SessionStartTime",
    date_format: str = "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
) -> DataFrame:
    """Parse session timestamps with the given format and add date part columns."""
    lines = read_table(spark, sf_dir, "session_lines")
    records = parse_records(
        lines, DeclaredSchema({date_column: "timestamp"}), keep=["line_id"]
    )
    raw_timestamp = column(date_column)
    parsed_df = records.select(
        parse_time(raw_timestamp, date_format).alias("started_at"),
        "line_id",
        raw_timestamp.alias("time_text"),
    )
    return add_date_parts(parsed_df, "started_at")


def course_lookup(
    spark: SparkSession, sf_dir: str, course_id: int = 1199555
) -> DataFrame:
    """Look up a course by ID, pushing the filter down to the database."""
    courses = restore_database(spark, sf_dir, "courses").look_up(
        "courses", "Id", course_id
    )
    return courses.select(col("Id").alias("CId"), "Name")


def _load_tables(export_lines: DataFrame, *tables: str) -> Database:
    spark = export_lines.sparkSession
    exports = ExportFolder(spark, new_temp_path(spark, "exports"))
    exports.restore(filter_datasets(export_lines, tables))
    destination = Destination(
        spark, LATEST_RUN_DATE, new_temp_path(spark, "lake"), new_database(spark)
    )
    nightly.refresh_tables(exports, tables, destination)
    return destination.tables()
