"""Daily activity star schema for BI tools. Dirty keys cause neither row loss nor join fan-out."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_date, zeroifnull

from studylake.functions.columns import all_not_null
from studylake.functions.keys import catalog_id
from studylake.operators.combine import union_all
from studylake.operators.skew import look_up
from studylake.session import run_concurrently
from studylake.sources.files import Files
from studylake.sources.reports import Reports

FACT_TABLE = "daily_activity"

_CATALOG_KEYS = ("course_id", "university_id")


@dataclass(frozen=True)
class ActivitySource:
    """A ``source`` table and its ``events``: the ``student_id`` and ``time`` of each source row."""

    source: DataFrame
    events: DataFrame


@dataclass(frozen=True)
class ActivityMart:
    """A directory containing the fact table and the ``student``, ``course`` and ``university``
    dimensions. Each dimension has one row per ID."""

    spark: SparkSession
    path: str

    def rebuild(
        self,
        activities: Mapping[str, ActivitySource],
        students: DataFrame,
        courses: DataFrame,
        universities: DataFrame,
    ) -> None:
        """Rebuild the mart with counts of each activity per day, course and university.

        The mart is built in a staging directory and published only if each total reconciles with
        its source row count. The reconciliation is stored with it as the ``totals`` report.
        """
        with Files(self.spark).replacing(self.path) as staging_dir:

            def materialize(name: str, df: DataFrame) -> DataFrame:
                df.write.parquet(f"{staging_dir}/{name}")
                return self.spark.read.schema(df.schema).parquet(
                    f"{staging_dir}/{name}"
                )

            catalogs = [
                materialize(entity, _deduplicate_catalog(df, entity))
                for entity, df in (("course", courses), ("university", universities))
            ]
            enrolments = materialize(
                "student", _deduplicate_enrolments(students, catalogs)
            )
            facts = materialize(FACT_TABLE, _daily_counts(activities, enrolments))

            fact_counts = facts.agg(
                *(zeroifnull(F.sum(name)) for name in activities)
            ).first()
            source_counts = run_concurrently(
                self.spark,
                lambda activity: activity.source.count(),
                activities.values(),
            )
            totals = {
                name: {"counted": fact_count, "source_rows": source_count}
                for name, fact_count, source_count in zip(
                    activities, fact_counts, source_counts
                )
            }
            if list(fact_counts) != source_counts:
                raise RuntimeError(
                    f"the facts do not add up to their sources: {totals}"
                )
            Reports(self.spark, staging_dir).add("totals", **totals)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{table}")

    def named_facts(self) -> DataFrame:
        """Return the fact table enriched with course and university names."""
        facts = self.read(FACT_TABLE)
        enriched_df = facts.join(self.read("course"), "course_id", "left")
        enriched_df = enriched_df.join(self.read("university"), "university_id", "left")
        key_columns = facts.columns[:3]
        count_columns = facts.columns[3:]
        return enriched_df.select(
            *key_columns, "course_name", "university_name", *count_columns
        )


def _deduplicate_catalog(catalog: DataFrame, entity: str) -> DataFrame:
    id_column = f"{entity}_id"
    name_column = f"{entity}_name"
    return (
        catalog.filter(all_not_null(id_column))
        .groupBy(id_column)
        .agg(F.min(name_column).alias(name_column))
    )


def _deduplicate_enrolments(
    students: DataFrame, catalogs: list[DataFrame]
) -> DataFrame:
    """Null out IDs not in the catalogs, then keep each student's max (course, university) pair."""
    source_pair = struct(*(catalog_id(key).alias(key) for key in _CATALOG_KEYS)).alias(
        "stated"
    )
    enrolments = students.filter(all_not_null("student_id")).select(
        "student_id", source_pair
    )
    pair_counts = enrolments.groupBy("stated").count()
    for key, catalog in zip(_CATALOG_KEYS, catalogs):
        pair_counts = pair_counts.join(
            catalog.select(key), col("stated")[key] == col(key), "left"
        )
    lookup_df = pair_counts.select(
        "stated", "count", struct(*_CATALOG_KEYS).alias("pair")
    )
    resolved_df = look_up(
        enrolments, lookup_df, "stated", weight="count", spread_by="student_id"
    )
    deduplicated_df = resolved_df.groupBy("student_id").agg(F.max("pair").alias("pair"))
    return deduplicated_df.select("student_id", "pair.*")


def _daily_counts(
    activities: Mapping[str, ActivitySource], enrolments: DataFrame
) -> DataFrame:
    """Count each activity per day, course and university. Pre-aggregating by student and day
    limits join skew from very active students."""
    flagged_events = union_all(
        activity.events.toDF("student_id", "time").select(
            "student_id",
            to_date("time").alias("activity_date"),
            *(lit(int(name == activity_name)).alias(name) for name in activities),
        )
        for activity_name, activity in activities.items()
    )
    sum_exprs = [F.sum(name).alias(name) for name in activities]
    student_daily_counts = flagged_events.groupBy("student_id", "activity_date").agg(
        *sum_exprs
    )
    joined_df = student_daily_counts.join(enrolments, "student_id", "left")
    return joined_df.groupBy("activity_date", *_CATALOG_KEYS).agg(*sum_exprs)
