"""Streams under many batches, failures and restarts. Lines written here are made up."""

import json
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from studylake import feeds
from studylake.operators.combine import create_literal_df
from studylake.plans.tiers.model import STORED_TIERS, TierModel
from studylake.registry import equivalent_sql
from studylake.session import overriding
from studylake.sources.files import Files
from studylake.sources.tables import SCHEMAS, read_table, read_tables
from studylake.streaming import queries
from studylake.streaming.drift import DriftingTiers
from studylake.streaming.follows import TrendingSubjects, UniqueFollows
from studylake.streaming.health import FeedHealth
from studylake.streaming.ingest import stream_ingest
from studylake.streaming.matching import FollowsWithSession
from studylake.streaming.replay import replay_in_batches, draining_run, replay
from studylake.streaming.runner import read_line_stream
from studylake.streaming.sessions import HourlySessions, LastSeen, StudyPeriods
from studylake.streaming.tables import KeyedTable
from tests.support import (
    Stopped,
    assert_same_rows,
    list_data_files,
    run_sql,
    fetch_sql_rows,
    crash_on_call,
)

NOON = datetime(2024, 3, 1, 12)
BATCH_WRITING_QUERIES = [
    queries.stream_sessions_per_hour,
    queries.stream_study_periods,
    queries.stream_student_last_seen,
    queries.stream_sessions_by_course,
    queries.stream_dedupe_follows,
    queries.stream_trending_subjects,
    queries.stream_follows_with_session,
    queries.stream_feed_health,
    queries.stream_user_tiers,
]


def at(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def create_timed_payload_df(spark, time_key: str, *minutes: tuple[float, float]):
    """One student's lines, each given as the minutes past noon of its own time and its arrival."""
    rows = [
        (
            int(arrival),
            at(arrival),
            json.dumps({"StudentId": "s", time_key: str(at(own))}),
        )
        for own, arrival in minutes
    ]
    return spark.createDataFrame(rows, SCHEMAS["session_lines"])


@pytest.mark.parametrize("query", BATCH_WRITING_QUERIES)
def test_many_batches_and_repeated_ones_change_nothing(
    spark, awkward_tables, monkeypatch, query
):
    failed = set()
    for_each_batch = DataStreamWriter.foreachBatch

    def fail_once_after_writing(writer, write):
        def write_then_fail(rows, batch):
            write(rows, batch)
            if batch in {0, 3, 4} - failed:
                failed.add(batch)
                raise Stopped

        return for_each_batch(writer, write_then_fail)

    def replay_with_restarts(job, *archives):
        start = job.start

        def start_until_drained(*streams):
            stream = start(*streams)
            try:
                stream.awaitTermination()
            except StreamingQueryException as error:
                assert Stopped.__name__ in str(error)
                return start_until_drained(*streams)
            return stream

        job.start = start_until_drained
        return replay(job, *archives, deliveries=7)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", fail_once_after_writing)
    monkeypatch.setattr(queries, "replay", replay_with_restarts)
    _, expected = run_sql(awkward_tables, equivalent_sql(query))
    assert_same_rows(query(spark, awkward_tables), expected)
    assert failed == {0, 3, 4}


@pytest.mark.parametrize(
    ("job_class", "table"),
    [
        (UniqueFollows, "follow_lines"),
        (TrendingSubjects, "follow_lines"),
        (HourlySessions, "session_lines"),
        (StudyPeriods, "session_lines"),
    ],
)
def test_state_holds_only_the_recent_past(spark, generated_tables, job_class, table):
    job = job_class(draining_run(spark))
    lines = read_table(spark, generated_tables, table)
    replay(job, lines)
    assert (
        0
        < spark.read.format("statestore").load(job.run.checkpoint).count()
        < lines.count() / 10
    )


@pytest.mark.parametrize(
    "query", [queries.stream_sessions_per_hour, queries.stream_study_periods]
)
def test_open_windows_are_read_from_rocksdb_as_well(spark, generated_tables, query):
    rocksdb = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    _, expected = run_sql(generated_tables, equivalent_sql(query))
    with overriding(spark, "spark.sql.streaming.stateStore.providerClass", rocksdb):
        assert_same_rows(query(spark, generated_tables), expected)


def test_lines_stop_waiting_for_a_match(spark, generated_tables):
    job = FollowsWithSession(draining_run(spark))
    replay(job, *read_tables(spark, generated_tables, "follow_lines", "session_lines"))
    oldest = (
        job.waiting_after(job.run.last_batch()).agg(F.min("received_at")).first()[0]
    )
    assert oldest.date() == date(2024, 3, 10)


@pytest.mark.parametrize("lagging", ["follows", "sessions"])
def test_a_match_survives_one_stream_lagging_far_behind(spark, tmp_path, lagging):
    lines = {
        "follows": create_timed_payload_df(
            spark, "FollowDate", (-500, -500), (30, 30), (900, 900)
        ),
        "sessions": create_timed_payload_df(
            spark, "SessionStartTime", (-600, -600), (0, 60), (950, 950)
        ),
    }
    job = FollowsWithSession(draining_run(spark))
    for first_delivery in (True, False):
        for name, rows in lines.items():
            comes_first = lit(name != lagging) | (col("line_id") < 0)
            rows.filter(comes_first == first_delivery).write.parquet(
                str(tmp_path / name), "append"
            )
        reader = spark.readStream.schema(SCHEMAS["session_lines"])
        job.start(
            *(reader.parquet(str(tmp_path / name)) for name in lines)
        ).awaitTermination()
    matches = job.result().select("followed_at", "session_started_at")
    assert_same_rows(matches, [(at(-500), None), (at(30), at(0)), (at(900), None)])


@pytest.mark.parametrize("silent", ["follow_lines", "session_lines"])
def test_lines_do_not_pile_up_while_one_stream_is_silent(
    spark, generated_tables, silent
):
    lines = {
        name: read_table(spark, generated_tables, name)
        for name in ("follow_lines", "session_lines")
    }
    lines[silent] = lines[silent].filter("received_at < '2024-01-08'")
    job = FollowsWithSession(draining_run(spark))
    matched = replay(job, *lines.values(), deliveries=4)
    statement = equivalent_sql(queries.stream_follows_with_session)
    cut_short = statement.replace(
        f"FROM {silent}", f"FROM {silent} WHERE received_at < '2024-01-08'"
    )
    assert_same_rows(matched, run_sql(generated_tables, cut_short)[1])
    oldest = (
        job.waiting_after(job.run.last_batch()).agg(F.min("received_at")).first()[0]
    )
    assert oldest.date() >= date(2024, 3, 9)


def test_a_line_too_late_to_be_matched_stops_the_job(spark):
    follows = create_timed_payload_df(spark, "FollowDate", (30, 30), (5000, 5000))
    sessions = create_timed_payload_df(spark, "SessionStartTime", (10, 10))
    job = FollowsWithSession(draining_run(spark))
    with pytest.raises(StreamingQueryException, match="too late to be matched"):
        for streams in replay_in_batches([follows, sessions], [col("line_id") > 10]):
            job.start(*streams).awaitTermination()


def test_the_latest_possible_line_still_joins_two_periods(spark):
    lines = create_timed_payload_df(
        spark, "SessionStartTime", (0, 0), (60, 60), (149, 89), (30, 90)
    )
    periods = replay(StudyPeriods(draining_run(spark)), lines, deliveries=4)
    assert_same_rows(periods, [("s", at(0), at(60), 3), ("s", at(149), at(149), 1)])


def test_open_windows_can_be_read_while_the_stream_runs(spark, tmp_path):
    job = HourlySessions(
        replace(draining_run(spark), drain=False, interval="100 milliseconds")
    )
    stream = job.start(
        spark.readStream.schema(SCHEMAS["session_lines"]).parquet(str(tmp_path))
    )
    try:
        for minute, expected in [
            (5, [(at(0), None, 1, 1)]),
            (6, [(at(0), None, 2, 1)]),
        ]:
            lines = create_timed_payload_df(spark, "SessionStartTime", (minute, minute))
            lines.write.parquet(str(tmp_path), mode="append")
            stream.processAllAvailable()
            assert_same_rows(job.result(), expected)
    finally:
        stream.stop()


def test_a_keyed_table_stays_right_and_bounded_over_many_folds(spark, tmp_path):
    schema = "key string, n bigint"
    table, totals = KeyedTable(spark, str(tmp_path), schema, ["key"]), {}
    for batch, keys in enumerate(
        [["a", None], ["b"], [], ["a"], [None], ["c"], ["c", "c"]] * 2
    ):
        for _ in range(1 + batch % 2):
            table.add(
                create_literal_df(spark, [(key, 1) for key in keys], schema), batch
            )
        totals |= {key: totals.get(key, 0) + keys.count(key) for key in keys}
        assert_same_rows(table.read(batch), totals.items())
    assert len(list(tmp_path.glob("part-*"))) <= 9


def test_small_batches_leave_a_large_table_alone(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, n bigint", ["id"])
    table.upsert(spark.range(1000).selectExpr("id", "1L AS n"), 0)
    large = list_data_files(tmp_path)
    for batch in range(1, 12):
        table.upsert(spark.range(batch, batch + 2).selectExpr("id", "2L AS n"), batch)
    assert large < list_data_files(tmp_path)
    assert (
        spark.read.parquet(*map(str, list_data_files(tmp_path) - large)).count() < 100
    )
    assert_same_rows(table.read().groupBy("n").count(), [(1, 988), (2, 12)])
    assert_same_rows(table.read(near=spark.range(2)), [(0, 1), (1, 2)])


def test_a_live_table_is_read_without_its_job(spark, generated_tables):
    job = LastSeen(draining_run(spark))
    replay(job, read_table(spark, generated_tables, "session_lines"), deliveries=3)
    _, expected = run_sql(
        generated_tables, equivalent_sql(queries.stream_student_last_seen)
    )
    assert_same_rows(KeyedTable.open(spark, job.run.output).read(), expected)


def test_broken_lines_are_quarantined_unchanged(spark, awkward_tables):
    job = FeedHealth(draining_run(spark))
    replay(job, *read_tables(spark, awkward_tables, "session_lines", "follow_lines"))
    stored = job.quarantine.read(job.run.last_batch()).select(
        "feed", "line_id", "payload"
    )
    broken = "SELECT feed, line_id, payload FROM stream_objects WHERE record IS NULL"
    assert_same_rows(
        stored, fetch_sql_rows(awkward_tables, f"{broken} AND feed <> 'clicks'")
    )


def test_centers_drift_with_each_user_counted_once(spark):
    events = create_literal_df(spark, [("busy",)] * 4 + [("idle",)], "user_key string")
    click = json.dumps({"studentId_clientType": "busy"})
    rows = [(n, at(n if n < 3 else 2 * 24 * 60), click) for n in range(10)]
    job = DriftingTiers(draining_run(spark), events, STORED_TIERS, decay=0.5)
    history = replay(
        job, spark.createDataFrame(rows, SCHEMAS["session_lines"]), deliveries=5
    )
    first = datetime(2024, 3, 1)
    third = datetime(2024, 3, 3)
    expected = [
        *[
            (first, 0, "Infrequent", (7 + 0.5) / 1.5, 1.5),
            (first, 1, "Moderated", 16, 0),
        ],
        *[(third, 0, "Infrequent", 1, 0.125), (third, 1, "Moderated", 14, 1)],
        *[(first, 2, "Frequent", 38, 0), (third, 2, "Frequent", 38, 0)],
    ]
    assert_same_rows(history, expected)
    assert TierModel.load(spark, job.model_path).centers == (1, 14, 38)


def test_drifting_centers_do_not_depend_on_the_batches(
    spark, generated_tables, empty_tables
):
    events, lines = read_tables(spark, generated_tables, "page_events", "event_lines")
    in_fourteen = replay(
        DriftingTiers(draining_run(spark), events), lines, deliveries=14
    )
    assert in_fourteen.count() >= 7 * 3
    assert_same_rows(
        in_fourteen, queries.stream_adapt_tier_model(spark, generated_tables)
    )
    assert queries.stream_adapt_tier_model(spark, empty_tables).isEmpty()


def test_the_endless_ingest_resumes_where_it_was_stopped(spark, tmp_path):
    inbox = tmp_path / "inbox"
    roots = (str(tmp_path / "lake"), str(tmp_path / "checkpoints"))
    inbox.mkdir()
    job = stream_ingest(
        spark, "sessions", feeds.SESSIONS, *roots, date(2024, 3, 1), "1 second"
    )
    for student in ("a", "b"):
        (inbox / f"{student}.json").write_text(
            json.dumps({"StudentId": student}) + "\nping\n"
        )
        stream = job.start(read_line_stream(spark, path=str(inbox)))
        stream.processAllAvailable()
        assert stream.isActive
        stream.stop()
    assert_same_rows(
        job.result().select("StudentId"), [("a",), ("b",), (None,), (None,)]
    )
    assert list_data_files(roots[0]) == list_data_files(
        tmp_path / "lake/sessions/2024/03/01"
    )

    by_event_date = stream_ingest(spark, "sessions", feeds.SESSIONS, *roots)
    with pytest.raises(ValueError, match="is the checkpoint of"):
        by_event_date.start(read_line_stream(spark, path=str(inbox)))


@pytest.mark.parametrize(
    ("step", "call", "day"), [("write_note", 2, 2), ("move", 2, 1)]
)
def test_a_batch_that_is_cut_off_is_resumed_on_a_later_day(
    spark, tmp_path, monkeypatch, step, call, day
):
    inbox = tmp_path / "inbox"
    roots = (str(tmp_path / "lake"), str(tmp_path / "checkpoints"))
    inbox.mkdir()

    def run_on(run_day: int, *students: str) -> None:
        for student in students:
            (inbox / f"{student}.json").write_text(json.dumps({"StudentId": student}))
        job = stream_ingest(
            spark, "s", feeds.SESSIONS, *roots, date(2024, 3, run_day), drain=True
        )
        job.start(read_line_stream(spark, path=str(inbox))).awaitTermination()

    monkeypatch.setattr(Files, step, crash_on_call(getattr(Files, step), call))
    with pytest.raises(StreamingQueryException, match=Stopped.__name__):
        run_on(1, "a", "b", "c")
    run_on(2, "d")
    stored = [
        (int(folder.name), row.StudentId)
        for folder in (tmp_path / "lake/s/2024/03").iterdir()
        for row in spark.read.parquet(str(folder)).collect()
    ]
    assert_same_rows(stored, [(day, "a"), (day, "b"), (day, "c"), (2, "d")])


def test_batch_jobs_may_not_write_into_a_streams_lake(
    spark, generated_tables, tmp_path
):
    roots = (str(tmp_path / "lake"), str(tmp_path / "checkpoints"))
    job = stream_ingest(spark, "events", feeds.CLICKS, *roots, drain=True)
    replay(job, read_table(spark, generated_tables, "event_lines"), as_text=True)
    with pytest.raises(RuntimeError, match="stream's sink"):
        job.lake.append(read_table(spark, generated_tables, "page_events"))


def test_a_socket_gives_the_same_column_as_a_folder(spark):
    lines = read_line_stream(spark, "socket")
    assert lines.isStreaming
    assert lines.dtypes == [("payload", "string")]
