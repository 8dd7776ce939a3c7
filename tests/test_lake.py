"""Tests for the file layout, crash recovery and idempotency of the lake jobs."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, to_date

from studylake import feeds
from studylake.operators.combine import create_empty_df, create_literal_df
from studylake.operators.records import DeclaredSchema
from studylake.plans.lake import compaction, upkeep
from studylake.sources.files import Files
from studylake.sources.lake import Lake
from studylake.sources.tables import read_table
from tests.support import (
    Stopped,
    assert_same_rows,
    list_data_files,
    get_executed_plan,
    measure_shuffle_bytes,
    crash_on_call,
)


@pytest.fixture
def clicks(spark, awkward_tables):
    return read_table(spark, awkward_tables, "page_events")


@pytest.fixture
def lines(spark, awkward_tables):
    return read_table(spark, awkward_tables, "event_lines")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "events"), feeds.CLICKS)


@pytest.fixture
def fragmented(lake, clicks) -> Lake:
    lake.append(clicks)
    lake.append(clicks)
    return lake


def read_rows(lake: Lake):
    return lake.read().select(*lake.row_type.names)


def count_files_per_day(lake: Lake) -> Counter:
    return Counter(path.parent for path in list_data_files(lake.path))


@pytest.mark.parametrize(
    ("step", "call"), [("write_note", 2), ("move", 1), ("move", 5)]
)
def test_interrupted_load_resumes_without_duplicates(
    lake, clicks, monkeypatch, step, call
):
    monkeypatch.setattr(Files, step, crash_on_call(getattr(Files, step), call))
    with pytest.raises(Stopped):
        lake.append_once(clicks, "monday")
    assert [lake.append_once(clicks, "monday") for _ in range(2)] == [
        clicks.count()
    ] * 2
    assert_same_rows(read_rows(lake), clicks)
    lake.append_once(clicks, "tuesday")
    assert lake.read().count() == 2 * clicks.count()


def test_reused_load_id_rejects_different_rows(lake, clicks):
    lake.append_once(clicks, "monday")
    for changed_df in (clicks.union(clicks.limit(1)), clicks.withColumn("nth", lit(9))):
        with pytest.raises(ValueError, match="not the same"):
            lake.append_once(changed_df, "monday")
    assert_same_rows(read_rows(lake), clicks)


def test_new_partitions_are_moved_as_directories(lake, clicks, monkeypatch):
    moved, move = [], Files.move
    monkeypatch.setattr(
        Files, "move", lambda *args: (moved.append(args[2]), move(*args))
    )
    lake.append(clicks.filter("year(event_at) = 2036"))
    lake.append_once(clicks, "monday")
    assert {path.endswith(".parquet") == ("year=2036" in path) for path in moved} == {
        True
    }


@pytest.mark.parametrize("load_id", ["", "..", "a/../..", "day=1", "*"])
def test_load_id_must_be_plain_directory_name(lake, clicks, load_id):
    with pytest.raises(ValueError, match="plain folder name"):
        lake.append_once(clicks, load_id)


def test_read_range_skips_files_outside_date_range(lake, clicks):
    lake.append(clicks)
    for path in list_data_files(lake.path):
        if not (
            path.match("year=2023/month=12/day=31/*")
            or path.match("*=2024/month=1/day=1/*")
        ):
            path.write_text("corrupted for the test, so that opening it fails")
    date_range = (date(2023, 12, 31), date(2024, 1, 1))
    expected_df = clicks.filter(to_date("event_at").between(*date_range))
    assert_same_rows(lake.read_range(*date_range).select(*clicks.columns), expected_df)


def test_schema_evolution_allows_widening_and_rejects_narrowing(spark, lake):
    def append_row(values: tuple, **column_types: str) -> None:
        schema = DeclaredSchema({"at": "timestamp", **column_types}, "at")
        df = create_literal_df(spark, [("2024-01-01", *values)], schema.stored_type)
        replace(lake, schema=schema).append(df)

    append_row((7, "gone"), amount="integer", note="string")
    old_files = list_data_files(lake.path)
    append_row((0.5, True), amount="double", flag="boolean")
    files = list_data_files(lake.path)
    for column in ("note", "amount"):
        with pytest.raises(ValueError, match=f"column '{column}'"):
            append_row((1,), **{column: "integer"})
    assert old_files < files == list_data_files(lake.path)
    stored_df = spark.read.parquet(lake.path).select("amount", "note", "flag")
    assert_same_rows(stored_df, [(7.0, "gone", None), (0.5, None, True)])


def test_erasure_rewrites_only_affected_partitions_and_can_empty_one(spark, lake):
    days = [date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 3), None]
    keys = [
        ["stays@site"],
        ["gone@site", "Gone@site", None],
        ["gone@phone", "gone"],
        ["gone@"],
    ]
    rows = [(day, key) for day, day_keys in zip(days, keys) for key in day_keys]
    lake.append(
        create_literal_df(spark, rows, "event_at timestamp_ntz, user_key string")
    )
    unaffected_files = {
        path for path in list_data_files(lake.path) if path.parent.name == "day=1"
    }
    erase_df = create_literal_df(spark, [("gone",)], "student_id string")

    assert_same_rows(
        upkeep.erase_students(lake, erase_df), zip(days, [1, 2, 0, 0], [0, 1, 2, 1])
    )
    files = list_data_files(lake.path)
    assert unaffected_files < files
    assert_same_rows(upkeep.erase_students(lake, erase_df), zip(days, [1, 2], [0, 0]))
    assert list_data_files(lake.path) == files


def test_erasure_warns_about_leftover_staged_rows(
    spark, fragmented, clicks, monkeypatch, caplog
):
    fragmented.append_once(clicks, "finished")
    monkeypatch.setattr(Files, "move", crash_on_call(Files.move, 1))
    monkeypatch.setattr(compaction, "_verify", crash_on_call(compaction._verify, 1))
    with pytest.raises(Stopped):
        fragmented.append_once(clicks, "halfway")
    with pytest.raises(Stopped):
        compaction.compact(fragmented)
    upkeep.erase_students(
        fragmented, create_literal_df(spark, [("s0",)], "student_id string")
    )
    assert "_loads/halfway is left" in caplog.text
    assert caplog.text.count("is left from a stopped job") == 2


def test_deduplication_keeps_rows_intact_and_is_idempotent(clicks):
    dedup_df = upkeep.deduplicate_events(clicks).drop("copies")
    assert set(dedup_df.collect()) <= set(clicks.collect())
    assert_same_rows(
        upkeep.deduplicate_events(dedup_df), dedup_df.withColumn("copies", lit(1))
    )


def create_wide_clicks_df(spark, rows: int):
    """Generate clicks for 100 students over three days, each with an incompressible payload."""
    return spark.range(rows, numPartitions=4).selectExpr(
        "make_timestamp_ntz(2024, 1, 1 + id % 3, 0, 0, 0) AS event_at",
        "md5(string(id)) AS event_uuid",
        "concat('s', id % 100, '@site') AS user_key",
        "'home' AS page_category",
        "array_join(transform(sequence(1, 4), n -> sha2(concat(n, id), 512)), '') AS custom_4",
    )


def test_deduplication_does_not_shuffle_payloads_of_unique_events(unaided):
    events_df = create_wide_clicks_df(unaided, 6000).union(
        create_wide_clicks_df(unaided, 60)
    )
    dedup_df = upkeep.deduplicate_events(events_df)
    rows = []
    shuffle_bytes = measure_shuffle_bytes(
        unaided, lambda: rows.extend(dedup_df.collect())
    )
    assert Counter(row.copies for row in rows) == {1: 5940, 2: 60}
    assert shuffle_bytes < sum(len(row.custom_4) for row in rows) / 10


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_deduplication_handles_edge_cases_at_any_filter_size(spark, monkeypatch, words):
    monkeypatch.setattr(upkeep, "_FILTER_WORDS", words)
    early = datetime(2024, 1, 1)
    late = datetime(2024, 2, 1)
    non_dupes = [(None, early, "a", "x")] * 2 + [(None,) * 4, ("E", late, "a", "x")]
    originals = [("e", early, "b", "x"), ("", late, "a", None), ("f", None, "a", "x")]
    dupes = [("e", late, "a", "x"), ("", None, "a", "x"), ("f", None, None, "x")]
    schema = "event_uuid string, event_at timestamp_ntz, user_key string, page_category string"
    hot_row = ("hot", early, "a", "x")
    paired = [(str(n), early, "a", "x") for n in range(200)]
    df = spark.createDataFrame(
        non_dupes + dupes + originals + [hot_row] * 300 + paired * 2, schema
    )
    expected = (
        [(*row, 1) for row in non_dupes]
        + [(*row, 2) for row in originals + paired]
        + [(*hot_row, 300)]
    )
    assert_same_rows(upkeep.deduplicate_events(df), expected)


def test_erasure_does_not_shuffle_retained_rows_or_add_files(unaided, lake):
    lake, df = replace(lake, spark=unaided), create_wide_clicks_df(unaided, 6000)
    lake.append(df)
    file_counts = count_files_per_day(lake)
    size = sum(path.stat().st_size for path in list_data_files(lake.path))
    erase_df = create_literal_df(unaided, [("s7",)], "student_id string")
    assert (
        measure_shuffle_bytes(unaided, lambda: upkeep.erase_students(lake, erase_df))
        < size / 20
    )
    assert_same_rows(lake.read().select(df.columns), df.filter("user_key != 's7@site'"))
    assert count_files_per_day(lake) == file_counts


@pytest.mark.parametrize("words", [1, 16, 1 << 20])
def test_erasure_is_exact_for_edge_case_keys_at_any_filter_size(
    spark, lake, monkeypatch, words
):
    monkeypatch.setattr(upkeep, "_FILTER_WORDS", words)
    days = [date(2024, 1, 1), None, date(2024, 1, 2), date(2024, 1, 3)]
    retained = [
        None,
        None,
        "Gone@site",
        "gone @site",
        *(f"s{n}@site" for n in range(46)),
    ]
    erased = ["gone@site", "gone@site", "gone@a@b", "gone", "@site", ""]
    keys = [retained + erased, retained * 2 + erased, retained, erased]
    rows = [(day, key) for day, day_keys in zip(days, keys) for key in day_keys]
    lake.append(
        create_literal_df(spark, rows, "event_at timestamp_ntz, user_key string")
    )
    unaffected_files = {
        path for path in list_data_files(lake.path) if path.parent.name == "day=2"
    }
    ids = ["gone", "", None, *(f"other{n}" for n in range(400))]
    erase_df = spark.createDataFrame(
        [(student_id,) for student_id in ids], "student_id string"
    )

    assert_same_rows(
        upkeep.erase_students(lake, erase_df), zip(days, [50, 100, 50, 0], [6, 6, 0, 6])
    )
    stored_df = lake.read().select(to_date("event_at"), "user_key")
    assert_same_rows(stored_df, [(day, key) for day, key in rows if key in retained])
    assert unaffected_files < list_data_files(lake.path)


def test_compaction_preserves_rows_and_is_idempotent(fragmented, clicks):
    compaction.compact(fragmented)
    assert set(count_files_per_day(fragmented).values()) == {1}
    assert_same_rows(read_rows(fragmented), clicks.union(clicks))
    assert not list_data_files(f"{fragmented.path}/_compaction")
    files = list_data_files(fragmented.path)
    compaction.compact(fragmented)
    assert list_data_files(fragmented.path) == files


def test_large_partition_of_identical_rows_is_split_by_target_size(spark, lake):
    for _ in range(6):
        lake.append(
            spark.range(100).selectExpr("TIMESTAMP_NTZ '2024-01-01' AS event_at")
        )
    size = sum(path.stat().st_size for path in list_data_files(lake.path))
    report_df = compaction.compact_and_report(lake, target_file_bytes=size // 3 + 1)
    assert_same_rows(report_df, [(2024, 1, 1, 600, 0, 6, 3)])


def write_day(lake: Lake, day: int, rows: int, files: int) -> int:
    """Append equal-sized files to a January 2024 partition and return its total size in bytes."""
    partition_dir = f"{lake.path}/year=2024/month=1/day={day}"
    events_df = lake.spark.range(rows, numPartitions=files).selectExpr(
        f"make_timestamp_ntz(2024, 1, {day}, 0, 0, 0) AS event_at",
        "sha2(string(id), 256) AS event_uuid",
    )
    events_df.write.parquet(partition_dir, mode="append")
    return sum(path.stat().st_size for path in list_data_files(partition_dir))


@pytest.mark.parametrize("files", [1, 3])
def test_compaction_merges_small_files_without_shuffle(spark, lake, files):
    size = max(write_day(lake, day, rows=12_000, files=6) for day in (1, 2))
    rows = lake.read().collect()
    assert (
        measure_shuffle_bytes(
            spark, lambda: compaction.compact(lake, size // files + 1)
        )
        < size / 20
    )
    assert list(count_files_per_day(lake).values()) == [files, files]
    assert Counter(lake.read().collect()) == Counter(rows)


def test_compaction_verifies_by_footers_and_reports_from_one_scan(
    spark, lake, monkeypatch
):
    target_bytes = write_day(lake, 1, rows=600, files=6) // 2 + 1
    dataframe_cls = type(spark.range(0))
    plans = []
    original_collect = dataframe_cls.collect

    def collect_spy(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return original_collect(rows)

    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    report_df = compaction.compact_and_report(lake, target_bytes)
    assert ["PushedAggregation: [COUNT(*)]" in plan for plan in plans[-2:]] == [
        True,
        True,
    ]
    assert get_executed_plan(report_df).count("FileScan parquet") == 1
    assert_same_rows(report_df, [(2024, 1, 1, 600, 600, 6, 2)])


def test_partition_stats_exclude_empty_files(lake):
    for day in (1, 2, 3):
        lake.replace_with_nothing(date(2024, 1, day))
    write_day(lake, 2, rows=10, files=1)
    write_day(lake, 3, rows=10, files=2)
    prior_stats_df = compaction.compact(lake)
    stats_df = compaction.compute_partition_stats(lake, prior_stats_df)
    assert_same_rows(prior_stats_df.select("day", "files"), [(2, 1), (3, 2)])
    assert_same_rows(stats_df.select("day", "rows", "files"), [(2, 10, 1), (3, 10, 1)])
    assert_same_rows(stats_df, compaction.compute_partition_stats(lake))


@pytest.mark.parametrize(
    ("ids", "expected"),
    [([], []), ([None, "", "e", "e"], [(None, None, None, 8, 2, 2, 1)])],
)
def test_compaction_handles_lake_without_dated_rows(spark, lake, ids, expected):
    rows = [(event_uuid, None) for event_uuid in ids]
    for _ in range(2):
        lake.append(
            create_literal_df(spark, rows, "event_uuid string, event_at timestamp_ntz")
        )
    assert_same_rows(compaction.compact_and_report(lake), expected)


def test_compaction_uses_one_task_per_output_file_despite_scan_splits(
    unaided, lake, monkeypatch
):
    lake = replace(lake, spark=unaided)
    unaided.conf.set("parquet.block.size", "50000")
    unaided.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    for day in (1, 2, 3):
        write_day(lake, day, rows=6000, files=2)
    task_counts = []
    original_stage = compaction._stage

    def stage_spy(lake, rows, *args):
        task_counts.append(rows.rdd.getNumPartitions())
        original_stage(lake, rows, *args)

    monkeypatch.setattr(compaction, "_stage", stage_spy)
    compaction.compact(lake)
    assert task_counts[0] == 3 and list(count_files_per_day(lake).values()) == [1, 1, 1]
    assert unaided.conf.get("spark.sql.files.maxPartitionBytes") == "100000"


@pytest.mark.parametrize("files_per_job", [1, 128])
def test_compaction_splits_oversized_file_and_merges_small_files(
    lake, monkeypatch, files_per_job
):
    monkeypatch.setattr(compaction, "_FILES_PER_JOB", files_per_job)
    for day in range(1, 7):
        write_day(lake, day, rows=10, files=4)
    target_bytes = write_day(lake, 3, rows=6000, files=1) // 3 + 1
    rows = lake.read().collect()
    compaction.compact(lake, target_bytes)
    assert sorted(count_files_per_day(lake).values()) == [1, 1, 1, 1, 1, 3]
    assert (
        max(path.stat().st_size for path in list_data_files(lake.path))
        < 1.25 * target_bytes
    )
    assert Counter(lake.read().collect()) == Counter(rows)


@pytest.mark.parametrize(
    ("step", "call"), [("_verify", 1), ("_publish", 1), ("_verify", 2)]
)
def test_interrupted_compaction_preserves_rows(
    fragmented, clicks, monkeypatch, step, call
):
    monkeypatch.setattr(
        compaction, step, crash_on_call(getattr(compaction, step), call)
    )
    with pytest.raises(Stopped):
        compaction.compact(fragmented)
    assert_same_rows(read_rows(fragmented), clicks.union(clicks))
    compaction.compact(fragmented)
    assert_same_rows(read_rows(fragmented), clicks.union(clicks))
    assert set(count_files_per_day(fragmented).values()) == {1}
    assert not list(Path(fragmented.path, "_compaction").rglob("*.parquet"))


def test_resumed_compaction_moves_staged_files_of_large_partition(
    spark, lake, monkeypatch
):
    for _ in range(3):
        df = spark.range(100, numPartitions=4).selectExpr(
            "TIMESTAMP_NTZ '2024-01-01' AS event_at"
        )
        df.write.parquet(f"{lake.path}/year=2024/month=1/day=1", mode="append")
    target_bytes = (
        sum(path.stat().st_size for path in list_data_files(lake.path)) // 4 + 1
    )
    monkeypatch.setattr(Files, "move", crash_on_call(Files.move, 2))
    with pytest.raises(Stopped):
        compaction.compact(lake, target_bytes)
    staged = {
        path.name
        for path in Path(lake.path).glob("_compaction/*/*=false/*/*/*/*.parquet")
    }
    compaction.resume_compaction(lake)
    published = {path.name for path in list_data_files(lake.path)}
    assert (len(staged), len(published), lake.read().count()) == (
        1,
        4,
        300,
    ) and staged < published


def test_compaction_recovers_partially_replaced_partition(
    spark, fragmented, clicks, monkeypatch
):
    monkeypatch.setattr(compaction, "_publish", crash_on_call(compaction._publish, 1))
    with pytest.raises(Stopped):
        compaction.compact(fragmented)
    partition_dir = f"{fragmented.path}/year=2024/month=1/day=1"
    create_empty_df(spark, fragmented.row_type).write.parquet(
        partition_dir, mode="overwrite"
    )

    with pytest.raises(RuntimeError, match="interrupted compaction"):
        fragmented.append(clicks)
    compaction.compact(fragmented)
    assert_same_rows(read_rows(fragmented), clicks.union(clicks))


def test_compaction_keeps_original_files_on_row_count_mismatch(fragmented, monkeypatch):
    original = compaction._with_file_numbers
    files = list_data_files(fragmented.path)
    monkeypatch.setattr(
        compaction, "_with_file_numbers", lambda *args: original(*args).limit(100)
    )
    with pytest.raises(RuntimeError, match="row count"):
        compaction.compact(fragmented)
    assert list_data_files(fragmented.path) == files


def test_compaction_rejects_schema_missing_stored_columns(fragmented):
    narrow_lake = replace(fragmented, schema=feeds.CLICKS.only("at", "uuid"))
    with pytest.raises(ValueError, match="would drop its columns"):
        compaction.compact(narrow_lake)


def test_reused_load_id_rejects_value_moved_to_another_column(lake, clicks):
    def with_note(column):
        null_columns = {f"custom_{n}": lit(None).cast("string") for n in (1, 2)}
        return clicks.withColumns(null_columns | {column: lit("note")})

    lake.append_once(with_note("custom_1"), "monday")
    with pytest.raises(ValueError, match="not the same"):
        lake.append_once(with_note("custom_2"), "monday")
