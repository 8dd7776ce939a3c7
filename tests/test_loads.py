"""Tests for table loads, the nightly run and student change tracking, using synthetic exports."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit, spark_partition_id

from studylake import feeds
from studylake.plans.loads import changes, nightly
from studylake.plans.loads.batch import (
    MODES,
    Destination,
    ExportRejectedError,
    run_batch,
)
from studylake.plans.loads.exports import audit_exports
from studylake.plans.loads.queries import load_students, student_course_history
from studylake.sources import database as databases
from studylake.sources.database import JdbcDatabase, ParquetDatabase, new_database
from studylake.sources.landing import ExportFolder, restore_lines
from studylake.sources.tables import read_table, read_tables
from tests.support import (
    Stopped,
    assert_same_rows,
    list_data_files,
    get_executed_plan,
    fetch_sql_rows,
    crash_on_call,
)

RUN_DATE = date(2024, 3, 11)


@pytest.fixture
def destination(spark, tmp_path) -> Destination:
    return Destination(spark, RUN_DATE, str(tmp_path / "lake"), new_database(spark))


def load_courses(destination: Destination, path: Path, text: str, **options) -> int:
    path.write_text(text)
    return run_batch(
        "etl", str(path), "courses", destination, schema=feeds.COURSES, **options
    )


@pytest.mark.parametrize("in_parquet", [False, True])
def test_export_overwrites_table_only_if_valid(spark, tmp_path, in_parquet):
    database = (
        ParquetDatabase(spark, str(tmp_path / "db"))
        if in_parquet
        else new_database(spark)
    )
    destination = Destination(spark, RUN_DATE, database=database)
    path = tmp_path / "courses.json"
    assert not database.has("courses")
    assert load_courses(destination, path, '[{"Id":9}]') == 1
    assert (
        load_courses(
            destination, path, '[{"Id":1,"Name":"Law"}]\r\n[]\r\n[{"Id":1}]\r\n'
        )
        == 2
    )
    with pytest.raises(ExportRejectedError, match="1 faulty line"):
        load_courses(destination, path, '[{"Id":2}]\n[{"Id":"new"}]')
    assert_same_rows(database.read("courses"), [(1, "Law"), (1, None)])


def test_successful_and_rejected_loads_are_reported(destination, tmp_path):
    load_courses(destination, tmp_path / "courses.json", '[{"Id":1},{"Id":2}]')
    with pytest.raises(ExportRejectedError):
        load_courses(destination, tmp_path / "courses.json", "[")
    loaded, rejected = destination.reports().read("courses")
    assert (loaded["run_date"], loaded["rows"], rejected["refused_lines"]) == (
        "2024-03-11",
        2,
        1,
    )


def test_multiline_json_export_requires_whole_files_option(destination, tmp_path):
    path = tmp_path / "courses.json"
    text = '[\n  {"Id": 1}\n]\n'
    with pytest.raises(ExportRejectedError):
        load_courses(destination, path, text)
    assert load_courses(destination, path, text, whole_files=True) == 1


def test_unknown_mode_is_rejected(destination):
    with pytest.raises(ValueError, match="unknown mode 'upload'"):
        run_batch("upload", "anywhere", "courses", destination)


@pytest.mark.parametrize("in_parquet", [False, True])
def test_write_failure_or_row_count_mismatch_preserves_table(
    spark, tmp_path, in_parquet
):
    database = (
        ParquetDatabase(spark, str(tmp_path / "db"))
        if in_parquet
        else new_database(spark)
    )
    database.replace("numbers", spark.range(3))
    with pytest.raises(RuntimeError, match="exactly 4 rows"):
        database.replace("numbers", spark.range(5), row_count=4)
    failing_df = spark.range(5).filter(assert_true(col("id") < 4, "lost").isNull())
    with pytest.raises(Exception, match="lost"):
        database.replace("numbers", failing_df, row_count=5)
    assert_same_rows(database.read("numbers"), spark.range(3))


def test_table_is_rewritten_when_task_retry_duplicates_rows(spark, monkeypatch):
    database = new_database(spark)
    original_count = JdbcDatabase._count
    pending_inserts = ["INSERT INTO {} VALUES (1)"]

    def insert_duplicate_and_count(self, table):
        while pending_inserts:
            self._execute(pending_inserts.pop().format(self._qualified(table)))
        return original_count(self, table)

    monkeypatch.setattr(JdbcDatabase, "_count", insert_duplicate_and_count)
    database.replace("numbers", spark.range(3))
    assert not pending_inserts
    assert_same_rows(database.read("numbers"), spark.range(3))


@pytest.mark.parametrize(
    "kind",
    ["id * id * id", "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id * id)"],
)
def test_jdbc_read_partitions_are_balanced_without_extra_columns(spark, kind):
    database = replace(new_database(spark), rows_per_connection=100)
    df = spark.range(803).selectExpr(
        "'same' AS text", f"if(id < 800, {kind}, NULL) AS Value"
    )
    database.replace("uneven", df)
    assert (
        spark.read.jdbc(database.url, f'"{database.schema}"."uneven"').columns
        == df.columns
    )
    assert_same_rows(database.read("uneven"), df)
    partition_sizes_df = database.read("uneven").groupBy(spark_partition_id()).count()
    assert sorted(size for _, size in partition_sizes_df.collect()) == [*[100] * 7, 103]


def test_lookup_uses_one_connection(spark):
    database = replace(new_database(spark), rows_per_connection=10)
    database.replace("numbers", spark.range(100))
    result_df = database.look_up("numbers", "id", 7)
    assert "[numPartitions=1]" in get_executed_plan(result_df)
    assert_same_rows(result_df, [(7,)])


def test_parquet_fallback_on_cluster_matches_jdbc(
    spark, generated_tables, monkeypatch, caplog
):
    jdbc_df = load_students(spark, generated_tables)
    monkeypatch.setattr(databases, "is_local", lambda spark: False)
    assert isinstance(new_database(spark), ParquetDatabase)
    assert "tables are Parquet folders" in caplog.text
    assert_same_rows(load_students(spark, generated_tables), jdbc_df)


@pytest.mark.parametrize("stage", ["etl", "datalake", "pivot"])
def test_interrupted_nightly_run_recovers_on_rerun(
    spark, generated_tables, destination, tmp_path, monkeypatch, caplog, stage
):
    exports = ExportFolder(spark, str(tmp_path / "exports"))
    clicks_dir = str(tmp_path / "clicks")
    exports.restore(read_table(spark, generated_tables, "account_export"))
    restore_lines(read_table(spark, generated_tables, "event_lines"), clicks_dir)

    monkeypatch.setitem(MODES, stage, crash_on_call(MODES[stage], 1))
    with pytest.raises(Stopped):
        nightly.run_nightly(exports, clicks_dir, destination)
    assert destination.snapshots("user_categories").dates() == []
    assert bool(list_data_files(destination.lake_root)) == (stage == "pivot")

    nightly.run_nightly(exports, clicks_dir, destination)
    assert "subscriptions is unchanged" in caplog.text
    row_counts_sql = "SELECT dataset, count(*) FROM current_records GROUP BY dataset"
    row_counts = dict(fetch_sql_rows(generated_tables, row_counts_sql))
    totals_sql = "SELECT count(*), count(DISTINCT user_key), count(user_key) FROM delivered_clicks"
    [(event_count, user_count, access_count)] = fetch_sql_rows(
        generated_tables, totals_sql
    )
    expected = [
        *((table, 0, None) for table in feeds.CATALOG_EXPORTS),
        *((table, row_counts[table], None) for table in feeds.ACCOUNT_EXPORTS),
        ("events", event_count, None),
        ("user_categories", user_count, access_count),
    ]
    assert_same_rows(nightly.count_outputs(destination), expected)


def test_audit_quarantines_bad_lines(spark, awkward_tables, tmp_path):
    lines_df = read_table(spark, awkward_tables, "catalog_export")
    path = str(tmp_path / "bad")
    audit_exports({"catalog_export": (lines_df, feeds.COURSES)}, path)
    sql = "SELECT line_id, payload FROM export_lines WHERE is_bad AND source_table LIKE 'catalog%'"
    quarantined_df = spark.read.parquet(path).select("line_id", "payload")
    assert_same_rows(quarantined_df, fetch_sql_rows(awkward_tables, sql))


def test_student_upsert_is_idempotent(spark, filled_tables, destination):
    stored_df, exports_df = read_tables(
        spark, filled_tables, "students", "account_export"
    )
    first_run = changes.upsert_students(stored_df, exports_df, destination).collect()
    remaining = [
        (row[0], *row[2:]) for row in first_run if row.change_type != "deleted"
    ]
    merged_df = destination.snapshots("students").read(RUN_DATE)
    assert_same_rows(merged_df, remaining)

    second_run = changes.upsert_students(merged_df, exports_df, destination).collect()
    assert {row.change_type for row in second_run} == {"unchanged"}
    assert_same_rows(destination.snapshots("students").read(RUN_DATE), remaining)
    assert_same_rows(destination.snapshots("student_changes").read(RUN_DATE), first_run)

    corrected_df = exports_df.withColumn(
        "payload", F.replace("payload", lit('"Id"'), lit('"No"'))
    )
    changes.upsert_students(merged_df, corrected_df, destination)
    assert destination.snapshots("students").read(RUN_DATE).isEmpty()


def test_students_are_unchanged_when_all_exports_are_rejected(
    spark, generated_tables, destination
):
    stored_df, exports_df = read_tables(
        spark, generated_tables, "students", "account_export"
    )
    malformed_df = exports_df.withColumn("payload", lit("[{"))
    assert changes.upsert_students(stored_df, malformed_df, destination).isEmpty()
    assert changes.find_removed_students(stored_df, malformed_df).isEmpty()
    assert not list_data_files(destination.lake_root)


def test_incremental_history_matches_full_rebuild(spark, awkward_tables, destination):
    exports_df = read_table(spark, awkward_tables, "account_export")
    history = destination.snapshots("history")
    for day in (5, 5, 7, 8, 10, 10):
        exports_to_date_df = exports_df.filter(col("export_date") <= date(2024, 3, day))
        periods_df = changes.update_course_history(exports_to_date_df, history)
    assert_same_rows(periods_df, student_course_history(spark, awkward_tables))
