"""Subject popularity and similarity reports based on student follows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from studylake.functions.columns import all_not_null
from studylake.operators.ranking import top_k_per_group
from studylake.operators.similarity import find_similar_items
from studylake.plans.students.accounts import get_catalog_ids


def distinct_follows(follows: DataFrame) -> DataFrame:
    """Return the distinct non-null (``student_id``, ``subject_id``) pairs."""
    key_columns = ["student_id", "subject_id"]
    return follows.filter(all_not_null(*key_columns)).select(*key_columns).distinct()


def top_subjects_per_course(
    follows: DataFrame,
    students: DataFrame,
    courses: DataFrame,
    subjects: DataFrame,
    k: int = 5,
) -> DataFrame:
    """Return the top ``k`` catalog subjects by follower count among each course's students."""
    enrolments = get_catalog_ids(students, "course").join(
        courses, "course_id", "left_semi"
    )
    names = subjects.groupBy("subject_id").agg(
        F.min("subject_name").alias("subject_name")
    )
    follower_counts = (
        distinct_follows(follows)
        .join(enrolments, "student_id")
        .groupBy("course_id", col("subject_id").cast("bigint").alias("subject_id"))
        .agg(count(lit(1)).alias("followers"))
        .join(names, "subject_id")
        .select("course_id", "subject_id", "subject_name", "followers")
    )
    return top_k_per_group(
        follower_counts, ["course_id"], [desc("followers"), "subject_id"], k
    )


def find_similar_subjects(pairs: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most similar subjects for each subject, based on follower overlap. Subjects
    must share at least two followers. ``pairs`` is a checkpointed :func:`distinct_follows` result.
    """
    column_names = (
        "subject_id",
        "ranking",
        "other_subject_id",
        "shared_students",
        "similarity",
    )
    return find_similar_items(pairs, best=k).toDF(*column_names)
