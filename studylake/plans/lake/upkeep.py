"""Data lake maintenance: erase removed students' data and deduplicate events."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, when, xxhash64

from studylake.functions.columns import nulls_last_sort_key
from studylake.functions.keys import extract_student_id
from studylake.functions.times import DATE_PARTS
from studylake.operators.membership import flag_bloom_matches
from studylake.plans.lake.compaction import resume_compaction
from studylake.sources.lake import Lake, partition_date
from studylake.workspace import checkpoint, materialize

log = logging.getLogger(__name__)

# Caps the broadcast Bloom filter size. Saturation sends more false positives to the exact
# comparison but never causes false negatives.
_FILTER_WORDS = 1 << 20
_IS_CANDIDATE = "_is_suspect"
_STUDENT = "_student"


def erase_students(lake: Lake, students: DataFrame) -> DataFrame:
    """Erase all clicks for ``students``, which must contain distinct ``student_id`` values.

    Only affected partitions are rewritten, and a Bloom filter selects the candidate clicks for the
    exact join. Returns ``rows_kept``, counted from the lake after erasure, and ``rows_erased``
    for each ``event_date`` originally in the lake.
    """
    resume_compaction(lake)
    students = materialize(students)
    is_candidate = col(_IS_CANDIDATE)
    join_condition = col(_STUDENT) == col("student_id")
    event_date = partition_date().alias("event_date")
    stats_df = checkpoint(
        _flag_erasure_candidates(lake.read(), students)
        .groupBy(
            event_date, is_candidate, when(is_candidate, col(_STUDENT)).alias(_STUDENT)
        )
        .count()
        .join(students, join_condition, "left")
        .groupBy("event_date")
        .agg(
            F.sum("count").alias("rows"),
            F.sum(is_candidate.cast("int") * col("count")).alias("suspects"),
            F.sum(col("student_id").isNotNull().cast("int") * col("count")).alias(
                "erased"
            ),
        )
    )
    affected_days = stats_df.filter(col("erased") > 0).collect()
    dates_to_rewrite = [
        day.event_date for day in affected_days if day.erased < day.rows
    ]
    if dates_to_rewrite:
        lake.require_declared_columns()
        retained_df = _flag_erasure_candidates(
            lake.read_days(dates_to_rewrite), students
        ).filter(~is_candidate)
        if false_positive_dates := [
            day.event_date for day in affected_days if day.erased < day.suspects
        ]:
            flagged_df = _flag_erasure_candidates(
                lake.read_days(false_positive_dates), students
            )
            false_positives_df = flagged_df.filter(is_candidate).join(
                students, join_condition, "left_anti"
            )
            retained_df = retained_df.unionByName(
                false_positives_df.hint("rebalance", *DATE_PARTS)
            )
        lake.replace_days(
            retained_df.drop(*DATE_PARTS, _STUDENT, _IS_CANDIDATE), file_by_file=True
        )
    for day in affected_days:
        if day.erased == day.rows:
            lake.replace_with_nothing(day.event_date)
    lake.reports.add(
        "erasure",
        rows=sum(day.erased for day in affected_days),
        days=len(affected_days),
    )
    for orphaned_dir in lake.leftovers():
        log.warning(
            "%s is left from a stopped job and may still hold erased clicks",
            orphaned_dir,
        )

    remaining_df = lake.read().select(
        event_date, lit(1).alias("kept"), lit(0).alias("erased")
    )
    return (
        remaining_df.union(stats_df.select("event_date", lit(0), "erased"))
        .groupBy("event_date")
        .agg(F.sum("kept").alias("rows_kept"), F.sum("erased").alias("rows_erased"))
    )


def _flag_erasure_candidates(clicks: DataFrame, students: DataFrame) -> DataFrame:
    """Add each click's student ID and flag possible matches in ``students`` with a Bloom filter."""
    keyed_df = clicks.withColumn(_STUDENT, extract_student_id("user_key"))
    erasure_keys_df = students.select(col("student_id").alias(_STUDENT))
    flagged_df = flag_bloom_matches(
        keyed_df, erasure_keys_df, [_STUDENT], _IS_CANDIDATE, _FILTER_WORDS
    )
    return flagged_df.withColumn(
        _IS_CANDIDATE, col(_IS_CANDIDATE) & col(_STUDENT).isNotNull()
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the earliest row for each ``event_uuid``, with its occurrence count in ``copies``.

    Rows with a null ID cannot be deduplicated, so all are retained. ID hashes are counted first
    so that full rows are shuffled only for potential duplicates.
    """
    has_id = col("event_uuid").isNotNull()
    hashed_df = events.withColumn("_id_hash", xxhash64("event_uuid"))
    duplicate_hashes_df = (
        hashed_df.filter(has_id).groupBy("_id_hash").count().filter(col("count") > 1)
    )
    flagged_df = flag_bloom_matches(
        hashed_df, duplicate_hashes_df, ["_id_hash"], _IS_CANDIDATE, _FILTER_WORDS
    )
    may_be_duplicate = has_id & col(_IS_CANDIDATE)
    sort_key = nulls_last_sort_key("event_at", "user_key", "page_category")
    deduplicated_df = (
        flagged_df.filter(may_be_duplicate)
        .groupBy("event_uuid")
        .agg(
            min_by(struct(*events.columns), sort_key).alias("kept"),
            count(lit(1)).alias("copies"),
        )
        .select("kept.*", "copies")
    )
    unique_df = flagged_df.filter(~may_be_duplicate).select(
        *events.columns, lit(1).alias("copies")
    )
    return deduplicated_df.unionByName(unique_df)
