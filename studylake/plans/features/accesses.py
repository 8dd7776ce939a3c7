"""Access counts per user, in total and by page category. A user is a (student, client) pair."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from studylake.functions.columns import column
from studylake.functions.keys import extract_client, extract_student_id
from studylake.functions.times import day_start
from studylake.operators.pivot import (
    Category,
    get_category_columns,
    distinct_categories,
    pivot_counts,
    unpivot_counts,
)
from studylake.session import run_concurrently
from studylake.sources.snapshots import SnapshotStore
from studylake.workspace import checkpoint

USER = "user_key"
CATEGORY = "page_category"
TOTAL = "count_all_access"

# The category values that the site uses for subject pages and file pages.
SUBJECT_PAGES = "disciplina"
FILE_PAGES = "arquivo"
MAIN_FEATURES = (SUBJECT_PAGES, FILE_PAGES, TOTAL)

FEATURE_TABLE_NAME = "user_categories"
SNAPSHOT_FILES = 4


def count_features(
    events_df: DataFrame, features: Sequence[str] = (TOTAL,)
) -> DataFrame:
    """Count each user's click events for the given features, each a page category or the total."""
    count_exprs = (
        (count(lit(1)) if name == TOTAL else count_if(col(CATEGORY) == name)).alias(
            name
        )
        for name in features
    )
    return events_df.filter(col(USER).isNotNull()).groupBy(USER).agg(*count_exprs)


def select_features(df: DataFrame, features: Sequence[str] = (TOTAL,)) -> DataFrame:
    """Select the given features from a stored feature table, regardless of which job wrote it.

    Columns are matched by their recorded category, or by name if they have none. Missing categories
    default to 0, but the total is required. The user column is ``user_key``, or else the first.
    """
    category_cols = get_category_columns(df)
    other_cols = {
        name: name for name in df.columns if name not in category_cols.values()
    }
    column_map = {**other_cols, **category_cols, TOTAL: TOTAL}
    count_exprs = (
        (column(column_map[name]) if name in column_map else lit(0))
        .cast("bigint")
        .alias(name)
        for name in features
    )
    return df.select(
        column(other_cols.get(USER, df.columns[0])).alias(USER), *count_exprs
    )


def unpivot_nonzero_counts(
    features_df: DataFrame, value_col: str = "accesses"
) -> DataFrame:
    """Unpivot a feature table to long format, keeping only nonzero counts."""
    return unpivot_counts(features_df, CATEGORY, value_col).filter(col(value_col) > 0)


def add_clicks(features_df: DataFrame, clicks_df: DataFrame) -> DataFrame:
    """Merge new clicks into a feature table, adding any new users and categories."""
    increment_df = checkpoint(
        clicks_df.groupBy(USER, CATEGORY).agg(count(lit(1)).alias("accesses"))
    )
    categories = [
        *get_category_columns(features_df),
        *distinct_categories(increment_df, CATEGORY),
    ]
    counts_df = (
        unpivot_nonzero_counts(features_df).drop(TOTAL).unionByName(increment_df)
    )
    return pivot_counts(counts_df, USER, CATEGORY, TOTAL, categories, weight="accesses")


def update_snapshot(
    snapshots: SnapshotStore, clicks_df: DataFrame, run_date: date
) -> DataFrame:
    """Incrementally build the ``run_date`` snapshot from the latest earlier snapshot and the new
    clicks. Reruns start from the same base snapshot, so the update is idempotent."""
    if not (prior_dates := [day for day in snapshots.dates() if day < run_date]):
        raise FileNotFoundError(f"{snapshots.name} has no snapshot before {run_date}")
    return snapshots.write(
        add_clicks(snapshots.read(prior_dates[-1]), clicks_df), run_date
    )


def compare_feature_tables(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the old and new access counts for each user and category."""
    old_counts_df = unpivot_nonzero_counts(old_df, "accesses_before").drop(TOTAL)
    union_df = unpivot_nonzero_counts(new_df).unionByName(
        old_counts_df, allowMissingColumns=True
    )
    return union_df.groupBy(USER, CATEGORY).agg(
        *(
            zeroifnull(F.max(name)).alias(name)
            for name in ("accesses_before", "accesses", TOTAL)
        )
    )


def backfill(
    events_df: DataFrame,
    snapshots: SnapshotStore,
    run_dates: Sequence[date],
    max_files: int | None = None,
) -> dict[date, DataFrame]:
    """Rebuild the snapshot for each run date from the clicks before the start of that day.

    The clicks are scanned once, and each user's running totals are kept only for the dates on
    which they change, so each snapshot needs only a filter. Returns the stored snapshots.
    """
    dates = sorted(set(run_dates))
    first_run = coalesce(
        *(when(col("event_at") < day_start(day), day) for day in dates)
    )
    counts_df = checkpoint(
        events_df.filter(col("event_at") < day_start(dates[-1]))
        .groupBy(USER, CATEGORY, first_run.alias("first_run"))
        .count()
    )
    categories = distinct_categories(counts_df, CATEGORY)
    first_seen = dict(counts_df.groupBy(CATEGORY).agg(F.min("first_run")).collect())
    totals_df = checkpoint(_running_totals(counts_df, categories))

    def rebuild_snapshot(day: date) -> DataFrame:
        start = col("valid_from")
        end = col("valid_to")
        snapshot_df = totals_df.filter(
            (start <= day) & (end.isNull() | (end > day))
        ).select("features.*")
        category_cols = get_category_columns(snapshot_df)
        unseen_cols = (
            category_cols[category]
            for category, first_run in first_seen.items()
            if first_run > day
        )
        return snapshots.write(snapshot_df.drop(*unseen_cols), day, max_files)

    return dict(
        zip(dates, run_concurrently(events_df.sparkSession, rebuild_snapshot, dates))
    )


def _running_totals(counts_df: DataFrame, categories: Sequence[Category]) -> DataFrame:
    """Return each user's cumulative counts as a ``features`` struct, one row per validity period."""
    keyed_df = counts_df.filter(col(USER).isNotNull()).withColumn(
        USER, struct(USER, "first_run")
    )
    increments_df = pivot_counts(
        keyed_df, USER, CATEGORY, TOTAL, categories, weight="count"
    )
    user = col(USER)[USER]
    first_run = col(USER)["first_run"]
    user_window = Window.partitionBy(user).orderBy(first_run)
    running_sums = (
        F.sum(column(name)).over(user_window) for name in increments_df.columns[1:]
    )
    row_type = StructType(
        [counts_df.schema[USER], *increments_df.schema[1:]]
    ).toNullable()
    return increments_df.select(
        struct(user, *running_sums).cast(row_type).alias("features"),
        first_run.alias("valid_from"),
        lead(first_run).over(user_window).alias("valid_to"),
    )


def aggregate_by_student(users_df: DataFrame) -> DataFrame:
    """Sum each student's accesses across clients and identify their most-used client."""
    clients_df = users_df.groupBy(
        extract_student_id(USER).alias("student_id"),
        extract_client(USER).alias("client"),
    ).agg(F.sum(TOTAL).alias("accesses"))
    usage_sort_key = struct(-col("accesses"), "client")
    return clients_df.groupBy("student_id").agg(
        F.sum("accesses").alias("accesses"),
        count(lit(1)).alias("clients"),
        F.min(usage_sort_key)["client"].alias("main_client"),
        F.max("accesses").alias("main_client_accesses"),
    )
