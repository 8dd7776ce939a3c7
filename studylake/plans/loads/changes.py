"""Change tracking between student exports, capturing history that a table overwrite would lose."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    row_number,
    struct,
    when,
)

from studylake.operators.combine import create_empty_df
from studylake.plans.loads.batch import Destination
from studylake.plans.loads.exports import (
    get_accepted_dates,
    compute_export_fingerprint,
    parse_export_records,
)
from studylake.sources.snapshots import SnapshotStore

_ATTRIBUTE_COLUMNS = (
    "registered_date",
    "state_name",
    "city_name",
    "university_id",
    "course_id",
    "signup_source",
)
_HISTORY_SCHEMA = "student_id string, valid_from date, valid_to date, university_id string, course_id string"


def compare_students(stored_df: DataFrame, exported_df: DataFrame) -> DataFrame:
    """Return one row per student ID in either input, with its ``change_type`` and latest values.

    Null IDs are ignored. Records with the same ID are deduplicated to the maximum attribute struct.
    """

    def deduplicate_by_id(students: DataFrame, alias: str) -> DataFrame:
        valid_df = students.filter(col("student_id").isNotNull())
        return valid_df.groupBy("student_id").agg(
            F.max(struct(*_ATTRIBUTE_COLUMNS)).alias(alias)
        )

    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    joined_df = deduplicate_by_id(stored_df, "old").join(
        deduplicate_by_id(exported_df, "new"), "student_id", "full"
    )
    latest_values = (
        coalesce(new, old)[name].alias(name) for name in _ATTRIBUTE_COLUMNS
    )
    return joined_df.select(
        "student_id", change_type.alias("change_type"), *latest_values
    )


def upsert_students(
    stored_df: DataFrame, export_lines: DataFrame, destination: Destination
) -> DataFrame:
    """Merge the latest accepted export into the stored students and return the change set.

    The change set and merged table are written as the ``student_changes`` and ``students``
    snapshots. If the latest ``students`` snapshot came from the same export, nothing is written,
    which preserves its change set. If no export is accepted, nothing is written and the result
    is empty.
    """
    latest_dates = get_accepted_dates(export_lines, "students")[-1:]
    changes = compare_students(
        stored_df, parse_export_records(export_lines, "students", latest_dates)
    )
    if not latest_dates:
        return changes.limit(0)
    student_store = destination.snapshots("students")
    fingerprint = compute_export_fingerprint(export_lines, "students", latest_dates[0])
    if fingerprint in map(student_store.note, student_store.dates()[-1:]):
        return changes
    changes = destination.snapshots("student_changes").write(
        changes, destination.run_date
    )
    merged_df = changes.filter(col("change_type") != "deleted").drop("change_type")
    student_store.write(merged_df, destination.run_date, note=fingerprint)
    return changes


def find_removed_students(stored_df: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Return stored student IDs missing from the latest accepted export (empty if none exists)."""
    stored_ids = stored_df.select("student_id").dropna().distinct()
    latest_dates = get_accepted_dates(export_lines, "students")[-1:]
    if not latest_dates:
        return stored_ids.limit(0)
    exported_df = parse_export_records(
        export_lines, "students", latest_dates, fields=["Id"]
    )
    return stored_ids.join(
        exported_df.select("student_id").distinct(), "student_id", "left_anti"
    )


def update_course_history(
    export_lines: DataFrame, history_store: SnapshotStore
) -> DataFrame:
    """Apply new exports to the SCD Type 2 history of each student's university and course.

    A period runs from ``valid_from`` to ``valid_to``, the date of the first accepted export in
    which the student is missing or has changed. The snapshot is stored under the date of the last
    export applied, so no export is applied twice.
    """
    last_applied_date = max(history_store.dates(), default=None)
    periods = (
        history_store.read(last_applied_date)
        if last_applied_date
        else create_empty_df(history_store.spark, _HISTORY_SCHEMA)
    )
    new_dates = get_accepted_dates(export_lines, "students", after=last_applied_date)
    if not new_dates:
        return periods

    state = struct("university_id", "course_id")
    exported_df = (
        parse_export_records(
            export_lines,
            "students",
            new_dates,
            fields=["Id", "UniversityId", "CourseId"],
        )
        .filter(col("student_id").isNotNull())
        .groupBy("student_id", "export_date")
        .agg(F.max(state).alias("state"))
        .withColumn("valid_from", col("export_date"))
    )
    is_open = col("valid_to").isNull()
    open_periods = periods.filter(is_open).select(
        "student_id", lit(last_applied_date), state, "valid_from"
    )
    updated_periods = _merge_consecutive_states(
        exported_df.union(open_periods),
        [last_applied_date, *new_dates] if last_applied_date else new_dates,
    )
    return history_store.write(
        periods.filter(~is_open).unionByName(updated_periods), new_dates[-1]
    )


def _merge_consecutive_states(states: DataFrame, export_dates: list[date]) -> DataFrame:
    """Merge each student's identical states in consecutive exports into validity periods."""
    position = array_position(lit(export_dates), col("export_date")).cast("int")
    state_window = Window.partitionBy("student_id", "state").orderBy("export_date")
    return (
        states.withColumn("run", position - row_number().over(state_window))
        .groupBy("student_id", "state", "run")
        .agg(
            F.min("valid_from").alias("valid_from"),
            get(lit(export_dates), F.max(position)).alias("valid_to"),
        )
        .select("student_id", "valid_from", "valid_to", "state.*")
    )
