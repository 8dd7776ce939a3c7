"""Joins and reports on student accounts. Tables have no primary keys, so rows or IDs may repeat."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, nullif, when, zeroifnull

from studylake.functions.keys import catalog_id, normalize_label, extract_student_id
from studylake.operators.combine import union_all


def student_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``student_id`` values."""
    return df.select("student_id").filter(col("student_id").isNotNull()).distinct()


def with_paying_flag(students: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add ``paying``, which is true for students with any payment."""
    payers = student_ids(subscriptions).withColumn("paying", lit(True))
    return students.join(payers, "student_id", "left").fillna({"paying": False})


def get_catalog_ids(students: DataFrame, entity: str) -> DataFrame:
    """Return distinct pairs of ``student_id`` and the numeric ID of the student's ``entity``,
    which is ``"course"`` or ``"university"``."""
    id_column = f"{entity}_id"
    return students.select(
        "student_id", catalog_id(id_column).alias(id_column)
    ).distinct()


def get_catalog_names(
    students: DataFrame, catalog: DataFrame, entity: str
) -> DataFrame:
    """Return distinct pairs of ``student_id`` and the name of the student's ``entity``."""
    id_column = f"{entity}_id"
    name_column = f"{entity}_name"
    joined_df = get_catalog_ids(students, entity).join(
        catalog.select(id_column, name_column).distinct(), id_column
    )
    return joined_df.select("student_id", name_column).distinct()


def join_courses(students: DataFrame, courses: DataFrame) -> DataFrame:
    """Inner join students to courses on the parsed course ID, dropping unmatched students."""
    enrolments = students.select(
        "student_id",
        "registered_date",
        "signup_source",
        col("course_id").alias("course_id_text"),
        catalog_id("course_id").alias("course_id"),
    )
    return enrolments.join(courses, "course_id").select(
        *enrolments.columns, "course_name"
    )


def count_by_place(students: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count distinct students and paying students by city, by state and in total."""
    location_columns = ["state_name", "city_name"]
    normalized_columns = (
        nullif(normalize_label(name), lit("")).alias(name) for name in location_columns
    )
    valid_df = students.filter(col("student_id").isNotNull()).select(
        "student_id", *normalized_columns
    )
    student_locations = with_paying_flag(valid_df.distinct(), subscriptions)

    def count_at_level(level: str, group_columns: list[str]) -> DataFrame:
        deduplicated_df = student_locations.select(
            *group_columns, "student_id", "paying"
        ).distinct()
        return deduplicated_df.groupBy(*group_columns).agg(
            lit(level).alias("place_level"),
            *(
                lit(None).cast("string").alias(name)
                for name in location_columns
                if name not in group_columns
            ),
            count(lit(1)).alias("students"),
            count_if("paying").alias("paying_students"),
        )

    rollup_df = union_all(
        [
            count_at_level("city", location_columns),
            count_at_level("state", location_columns[:1]),
            count_at_level("total", []),
        ]
    )
    return rollup_df.select(
        "place_level", *location_columns, "students", "paying_students"
    )


def check_referential_integrity(
    students: DataFrame,
    courses: DataFrame,
    universities: DataFrame,
    subscriptions: DataFrame,
    events: DataFrame,
    subjects: DataFrame,
    follows: DataFrame,
) -> DataFrame:
    """For each foreign key, count the rows that match zero, one or multiple parent rows."""
    clicks = events.select(extract_student_id("user_key").alias("student_id"))
    return union_all(
        [
            _check_foreign_key(
                "student_course", students, courses, "course_id", as_text=True
            ),
            _check_foreign_key(
                "student_university",
                students,
                universities,
                "university_id",
                as_text=True,
            ),
            _check_foreign_key(
                "payment_student", subscriptions, students, "student_id"
            ),
            _check_foreign_key("event_student", clicks, students, "student_id"),
            _check_foreign_key("follow_subject", follows, subjects, "subject_id"),
        ]
    )


def _check_foreign_key(
    relationship: str,
    child_df: DataFrame,
    parent_df: DataFrame,
    key: str,
    as_text: bool = False,
) -> DataFrame:
    foreign_key = col("pointer")
    match_count = col("matches")
    child_counts = child_df.groupBy(col(key).alias("pointer")).count()
    parent_counts = parent_df.groupBy(key).agg(count(lit(1)).alias("matches"))

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    join_key = catalog_id(foreign_key) if as_text else foreign_key
    return child_counts.join(parent_counts, join_key == col(key), "left").agg(
        lit(relationship).alias("link"),
        count_rows_where(lit(True)).alias("row_count"),
        count_rows_where(foreign_key.isNull()).alias("null_refs"),
        count_rows_where(foreign_key.isNotNull() & match_count.isNull()).alias(
            "unmatched"
        ),
        count_rows_where(match_count == 1).alias("matched_once"),
        count_rows_where(match_count > 1).alias("matched_many"),
    )
