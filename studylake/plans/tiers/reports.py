"""Reports that join user tiers to students, courses, universities and payments.

Both sides of every join are pre-aggregated to avoid data skew from students with many users or
courses with many students.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc, lit, when

from studylake.functions.keys import catalog_id, extract_student_id
from studylake.functions.times import day_start
from studylake.operators.ranking import (
    number_rows,
    sample_per_group,
    top_k,
    top_k_per_group,
    with_share,
)
from studylake.plans.features.accesses import TOTAL, USER
from studylake.plans.students.accounts import (
    get_catalog_names,
    student_ids,
    with_paying_flag,
)
from studylake.plans.tiers.model import TIERS, TierModel
from studylake.plans.tiers.segmentation import Segmentation


def accesses_by_course(
    user_tiers: DataFrame,
    students: DataFrame,
    courses: DataFrame,
    tiers: Sequence[str] = TIERS,
) -> DataFrame:
    """Return one row per ``course_name`` that has users, with a column of total accesses per tier.

    Every matching combination of user, student row and course row contributes, so duplicate rows
    multiply the totals. Duplicates are applied as row count weights to avoid join fan-out.
    """
    enrolments = students.groupBy(
        "student_id", catalog_id("course_id").alias("course_id")
    ).count()
    course_counts = courses.groupBy("course_id", "course_name").count()
    weighted_sums = [F.sum(col(tier) * col("count")).alias(tier) for tier in tiers]
    student_accesses = _accesses_by_student(user_tiers, tiers).join(
        enrolments, "student_id"
    )
    by_course_id = student_accesses.groupBy("course_id").agg(*weighted_sums)
    return (
        by_course_id.join(course_counts, "course_id")
        .groupBy("course_name")
        .agg(*weighted_sums)
    )


def top_courses_per_tier(course_accesses: DataFrame, k: int = 10) -> DataFrame:
    """Return each tier's top ``k`` courses by accesses, given :func:`accesses_by_course` output."""
    long_df = course_accesses.unpivot("course_name", list(TIERS), "tier", "accesses")
    order_by = [desc("accesses"), asc_nulls_last("course_name")]
    return top_k_per_group(long_df.filter(col("accesses") > 0), ["tier"], order_by, k)


def top_courses_of_frequent_users(
    segmentation: Segmentation, students: DataFrame, courses: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` courses by accesses in the fitted Frequent tier, with its lower bound."""
    frequent = _accesses_by_learned_tier(segmentation, students, courses).filter(
        col("Frequent") > 0
    )
    counts = frequent.select("Name", col("Frequent").alias("count"), "frequent_from")
    return top_k(counts, [desc("count"), asc_nulls_last("Name")], k)


def engagement_by_course(
    segmentation: Segmentation, students: DataFrame, courses: DataFrame
) -> DataFrame:
    """Return each course's accesses by fitted tier, with row numbers in course name order."""
    numbered = number_rows(
        _accesses_by_learned_tier(segmentation, students, courses), ["Name"], "row_no"
    )
    return numbered.withColumn("row_no", col("row_no").cast("int"))


def _accesses_by_learned_tier(
    segmentation: Segmentation, students: DataFrame, courses: DataFrame
) -> DataFrame:
    """Sum course accesses by fitted tier. Empty unless there are three tiers, as the names assume."""
    lower_bounds = dict(
        segmentation.tier_profile().select("tier", "min_accesses").collect()
    )
    user_tiers = segmentation.tiers.tiered(segmentation.split.kept)
    has_all_tiers = lit(set(lower_bounds) == set(TIERS))
    course_accesses = accesses_by_course(user_tiers, students, courses).filter(
        has_all_tiers
    )
    return course_accesses.select(
        col("course_name").alias("Name"),
        *TIERS,
        lit(lower_bounds.get("Moderated")).cast("bigint").alias("moderated_from"),
        lit(lower_bounds.get("Frequent")).cast("bigint").alias("frequent_from"),
    )


def accesses_by_university(
    user_tiers: DataFrame, students: DataFrame, universities: DataFrame
) -> DataFrame:
    """Return student count and accesses by tier per university name. Users count once per name."""
    university_names = get_catalog_names(students, universities, "university")
    return (
        _accesses_by_student(user_tiers)
        .join(university_names, "student_id")
        .groupBy("university_name")
        .agg(
            count(lit(1)).alias("students"),
            *(F.sum(tier).alias(tier) for tier in TIERS),
        )
    )


def _accesses_by_student(
    user_tiers: DataFrame, tiers: Sequence[str] = TIERS
) -> DataFrame:
    def sum_accesses(tier: str) -> Column:
        return F.sum(when(col("tier") == tier, col(TOTAL)).otherwise(0)).alias(tier)

    return user_tiers.groupBy(extract_student_id(USER).alias("student_id")).agg(
        *map(sum_accesses, tiers)
    )


def paying_share_by_tier(
    users: DataFrame, students: DataFrame, subscriptions: DataFrame, model: TierModel
) -> DataFrame:
    """Return the share of students who have ever paid, by the tier of their most active client."""
    max_accesses = users.groupBy(extract_student_id(USER).alias("student_id")).agg(
        F.max(TOTAL).alias(TOTAL)
    )
    return (
        with_paying_flag(student_ids(students), subscriptions)
        .join(max_accesses, "student_id", "left")
        .groupBy(model.tier().alias("tier"))
        .agg(
            count(lit(1)).alias("students"), count_if("paying").alias("paying_students")
        )
        .withColumn("paying_share", col("paying_students") / col("students"))
    )


def tier_migration(events: DataFrame, model: TierModel, month: date) -> DataFrame:
    """Count user transitions between tiers from the month containing ``month`` to the next."""
    start = month.replace(day=1)
    next_month_start, end = (
        (start + timedelta(days=31 * months)).replace(day=1) for months in (1, 2)
    )
    event_at = col("event_at")
    monthly_counts = (
        events.filter(
            col(USER).isNotNull()
            & (event_at >= day_start(start))
            & (event_at < day_start(end))
        )
        .groupBy(USER)
        .agg(
            count_if(event_at < day_start(next_month_start)).alias("earlier"),
            count_if(event_at >= day_start(next_month_start)).alias("later"),
        )
    )
    transitions = monthly_counts.groupBy(
        model.tier("earlier").alias("from_tier"), model.tier("later").alias("to_tier")
    ).agg(count(lit(1)).alias("users"))
    return with_share(transitions, ["from_tier"], "users")


def sample_tiers(
    users: DataFrame, model: TierModel, sample_size: int, seed: int
) -> DataFrame:
    """Return a reproducible sample of each tier, including outliers, with the tier's full size."""
    user_tiers = users.select(USER, model.tier().alias("tier"), TOTAL)
    tier_sizes = user_tiers.groupBy("tier").agg(count(lit(1)).alias("tier_users"))
    sampled = sample_per_group(user_tiers, ["tier"], USER, sample_size, seed)
    return sampled.join(tier_sizes, "tier").select(*user_tiers.columns, "tier_users")
