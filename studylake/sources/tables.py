"""Readers for the site's tables, each stored as ``<name>.parquet`` in one folder.

Six *stored* tables are snapshots of the database and click lake, taken when the folder was created.
Five *raw* tables archive the text lines received by the batch loads and streams.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from studylake import feeds
from studylake.operators.records import parse_and_rename_records

# Date range of the tables: the first day with clicks, the morning the stored tables were
# snapshotted, and the morning after the last raw line arrived.
TRACKING_START = date(2023, 12, 25)
STORED_RUN_DATE = date(2024, 3, 4)
LATEST_RUN_DATE = date(2024, 3, 11)

EXPORT_LINES_SCHEMA = "line_id bigint, dataset string, export_date date, payload string"
STREAM_LINES_SCHEMA = "line_id bigint, received_at timestamp_ntz, payload string"

SCHEMAS = {
    "universities": "university_id bigint, university_name string",
    "courses": "course_id bigint, course_name string",
    "subjects": "subject_id bigint, subject_name string",
    "students": feeds.STUDENTS.stored_type,
    "subscriptions": feeds.SUBSCRIPTIONS.stored_type,
    "page_events": feeds.CLICKS.stored_type,
    "catalog_export": EXPORT_LINES_SCHEMA,
    "account_export": EXPORT_LINES_SCHEMA,
    "event_lines": "line_id bigint, received_at timestamp_ntz, file_name string, payload string",
    "session_lines": STREAM_LINES_SCHEMA,
    "follow_lines": STREAM_LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the archived session lines into ``started_at`` and ``student_id``, one row per line."""
    schema = feeds.SESSIONS.only("StudentId", "SessionStartTime")
    return parse_and_rename_records(read_table(spark, folder, "session_lines"), schema)


def read_follows(spark: SparkSession, folder: str, dated: bool = False) -> DataFrame:
    """Parse the archived follow lines into ``student_id`` and ``subject_id``, one row per line.
    If ``dated`` is true, also parse ``followed_at``."""
    schema = feeds.FOLLOWS if dated else feeds.FOLLOWS.only("StudentId", "SubjectId")
    return parse_and_rename_records(read_table(spark, folder, "follow_lines"), schema)
