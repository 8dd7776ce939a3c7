"""End-to-end CLI tests, from input files to stored outputs. The JSON test data is synthetic."""

import json
import shlex
from collections import Counter
from datetime import datetime
from itertools import product

import pytest

from studylake.cli import main
from studylake.operators.combine import union_all
from studylake.plans.features.queries import trim_outliers_multi
from studylake.plans.tiers.model import TierModel
from studylake.registry import equivalent_sql
from studylake.sources.database import new_database
from studylake.sources.landing import ExportFolder, restore_lines
from studylake.sources.tables import read_table, read_tables, table_path
from studylake.streaming.queries import stream_sessions_per_hour
from tests.support import assert_same_rows, list_data_files, run_sql, fetch_sql_rows


@pytest.fixture
def run(spark):
    return lambda command: main(shlex.split(command), spark)


@pytest.fixture
def database(spark):
    return new_database(spark)


def login(database) -> str:
    return f"--jdbc-url '{database.url}' --db-schema {database.schema}"


def test_etl_with_custom_schema_and_date_format(run, database, tmp_path):
    (tmp_path / "paid.json").write_text(
        '[{"Who": "s1", "When": "09/03/2024", "Sum": 9.5}]'
    )
    schema = '{"Who": "string", "When": "timestamp", "Sum": "double"}'
    date_args = "--date-column When --date-format dd/MM/yyyy"
    run(
        f"etl {tmp_path}/paid.json paid --schema '{schema}' {date_args} {login(database)}"
    )
    assert_same_rows(database.read("paid"), [(datetime(2024, 3, 9), "s1", 9.5)])


def test_datalake_compact_and_pivot_with_custom_columns(spark, run, tmp_path):
    (tmp_path / "in.json").write_text(
        '{"at": "2024-03-09 10:00:00", "who": "a", "Page Kind": "x"}'
    )
    schema = '{"Page Kind": "string", "who": "string", "at": "timestamp"}'
    schema_args = f"--schema '{schema}' --date-column at"
    for _ in range(2):
        run(f"datalake {tmp_path}/in.json events {schema_args} --lake-root {tmp_path}")
    run(f"compact {tmp_path}/events {schema_args}")
    assert len(list_data_files(tmp_path / "events/year=2024/month=3/day=9")) == 1

    column_args = "--user-column who --category-column Page_Kind"
    run(
        f"pivot {tmp_path}/events users {column_args} --lake-root {tmp_path} --run-date 2024-03-10"
    )
    pivot_df = spark.read.parquet(f"{tmp_path}/users/2024/03/10")
    assert pivot_df.first().asDict() == {"who": "a", "x": 2, "count_all_access": 2}


def test_nightly_then_analyze(spark, run, database, generated_tables, tmp_path):
    exports_df = union_all(
        read_tables(spark, generated_tables, "catalog_export", "account_export")
    )
    ExportFolder(spark, f"{tmp_path}/exports").restore(exports_df)
    restore_lines(
        read_table(spark, generated_tables, "event_lines"), f"{tmp_path}/clicks"
    )
    common_args = f"--lake-root {tmp_path} --run-date 2024-03-11 {login(database)}"
    run(
        f"nightly --exports {tmp_path}/exports --clicks {tmp_path}/clicks {common_args}"
    )
    run(f"analyze {common_args}")

    def read_snapshot(name: str) -> list:
        return spark.read.parquet(f"{tmp_path}/{name}/2024/03/11").collect()

    users = read_snapshot("user_tiers")
    assert len(users) + len(read_snapshot("outlier_users")) == len(
        read_snapshot("user_categories")
    )
    assert sum(tier.users for tier in read_snapshot("tier_profile")) == len(users)

    enrolments_sql = """
        SELECT student_id, record ->> 'Name' FROM exported_students JOIN current_records
        ON TRY_CAST(course_id AS BIGINT) = TRY_CAST(record ->> 'Id' AS BIGINT)
        WHERE dataset = 'courses'"""
    frequent_accesses = Counter()
    for (student, course), user in product(
        fetch_sql_rows(generated_tables, enrolments_sql), users
    ):
        if user.tier == "Frequent" and user.user_key.split("@")[0] == student:
            frequent_accesses[course] += user.count_all_access
    assert frequent_accesses
    assert {
        row.Name: row["count"] for row in read_snapshot("top_courses")
    } == frequent_accesses
    assert (
        Counter(
            {row.Name: row.Frequent for row in read_snapshot("engagement_by_course")}
        )
        == frequent_accesses
    )
    assert (
        len(
            TierModel.load(
                spark, f"{tmp_path}/tier_model/2024/03/11/tiers.json"
            ).centers
        )
        == 3
    )


def test_stream_drains_input_folder(spark, run, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/1.json").write_text(
        '{"SubjectId": 7, "FollowDate": "2024-03-09 10:00:00"}'
    )
    sink_args = (
        f"--lake-root {tmp_path} --checkpoints {tmp_path}/checkpoints --by-event-date"
    )
    run(
        f"stream follows --feed follows --option path={tmp_path}/inbox {sink_args} --drain"
    )
    output_df = spark.read.parquet(f"{tmp_path}/follows")
    assert_same_rows(output_df.select("subject_id", "day"), [(7, 9)])


def test_maintenance_commands_with_custom_lake_path(
    spark, run, generated_tables, tmp_path
):
    lake_path = f"{tmp_path}/events"
    lines_path = table_path(generated_tables, "event_lines")

    def count_rows(query: str) -> int:
        return fetch_sql_rows(generated_tables, f"SELECT count(*) FROM ({query})")[0][0]

    run(
        f"screen {lake_path} {lines_path} --quarantine {tmp_path}/aside --load-id first"
    )
    quarantined_count = spark.read.parquet(f"{tmp_path}/aside/first").count()
    assert spark.read.parquet(lake_path).count() + quarantined_count == count_rows(
        "FROM delivered_clicks"
    )

    run(f"merge {lake_path} {lines_path}")
    event_ids_df = spark.read.parquet(lake_path).select("event_uuid").distinct()
    assert event_ids_df.count() == count_rows(
        "SELECT DISTINCT event_uuid FROM delivered_clicks"
    )

    deleted_student_sql = "SELECT min(student_id) FROM students ANTI JOIN exported_students USING (student_id)"
    students = ["stays", fetch_sql_rows(generated_tables, deleted_student_sql)[0][0]]
    clicks = (
        {"at": "1960-01-01 10:00:00", "studentId_clientType": key} for key in students
    )
    (tmp_path / "old.json").write_text("\n".join(map(json.dumps, clicks)))
    date_range_args = "--first-day 1960-01-01 --last-day 1960-01-01"
    run(f"reload {lake_path} {tmp_path}/old.json --feed clicks {date_range_args}")
    run(f"erase {lake_path} {generated_tables}")
    run(f"backfill {lake_path} 1960-01-02 --lake-root {tmp_path}")
    snapshot_df = spark.read.parquet(f"{tmp_path}/user_categories/1960/01/02")
    assert_same_rows(snapshot_df, [("stays", 1, 1)])


def test_live_maintains_table_and_rejects_missing_inputs(
    spark, run, generated_tables, tmp_path
):
    read_table(spark, generated_tables, "session_lines").write.parquet(f"{tmp_path}/in")
    common_args = f"--lake-root {tmp_path} --checkpoints {tmp_path}/checkpoints --sessions {tmp_path}/in"
    run(f"live sessions_per_hour {common_args} --drain")
    output_df = spark.read.parquet(
        f"{tmp_path}/sessions_per_hour", recursiveFileLookup=True
    )
    assert_same_rows(
        output_df,
        run_sql(generated_tables, equivalent_sql(stream_sessions_per_hour))[1],
    )
    with pytest.raises(ValueError, match="needs --tables"):
        run(f"live sessions_by_course {common_args}")


def test_query_accepts_parameters_and_writes_output(
    spark, run, generated_tables, tmp_path
):
    query_args = "--set features=arquivo,disciplina --set factor=0.5"
    run(
        f"query trim_outliers_multi {generated_tables} {query_args} --output {tmp_path}/out"
    )
    expected_df = trim_outliers_multi(
        spark, generated_tables, ["arquivo", "disciplina"], 0.5
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected_df)
    with pytest.raises(ValueError, match="colour"):
        run(f"query trim_outliers_multi {generated_tables} --set colour=red")


def test_list_shows_parameters_and_descriptions(run, capsys):
    run("list")
    assert "preview_user_features(rows): The main features" in capsys.readouterr().out


def test_unknown_command_fails(run):
    with pytest.raises(SystemExit, match="2"):
        run("upload somewhere")
