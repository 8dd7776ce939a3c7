"""Analyze tracker-defined visits and sessions derived from inactivity gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from studylake.functions.columns import all_not_null, nulls_last_sort_key
from studylake.functions.times import MINUTE, epoch_micros
from studylake.operators.ranking import with_share
from studylake.operators.sequences import count_transitions, sessionize


def summarize_visits(events: DataFrame) -> DataFrame:
    """Return one row per visit with its first signed-in user, start and end times, event and page
    counts, and entry and exit categories. Timestamp ties use ascending code point order.
    """
    clicks = events.filter(all_not_null("session_uuid", "event_at")).withColumn(
        "backwards", -epoch_micros(col("event_at"))
    )
    user_sort_key = when(col("user_key").isNotNull(), struct("event_at", "user_key"))
    visits = clicks.groupBy("session_uuid").agg(
        F.min(user_sort_key)["user_key"].alias("user_key"),
        F.min(nulls_last_sort_key("event_at", "page_category")).alias("entry"),
        F.min(nulls_last_sort_key("backwards", "page_category")).alias("exit"),
        F.max("event_at").alias("ended_at"),
        count(lit(1)).alias("events"),
    )
    # Run the distinct count separately to avoid shuffling the aggregates above once per page.
    page_counts = clicks.groupBy("session_uuid").agg(
        count_distinct("page_name").alias("pages")
    )
    return visits.join(page_counts, "session_uuid").select(
        "session_uuid",
        "user_key",
        col("entry.event_at").alias("started_at"),
        "ended_at",
        "events",
        "pages",
        col("entry.page_category").alias("entry_category"),
        col("exit.page_category").alias("exit_category"),
    )


def user_sessions(events: DataFrame, gap_seconds: int = 30 * MINUTE) -> DataFrame:
    """Split each user's events into numbered sessions on gaps longer than ``gap_seconds``."""
    sessions = sessionize(events, "user_key", "event_at", "page_category", gap_seconds)
    return sessions.withColumnRenamed("labels", "categories")


def category_transitions(events: DataFrame) -> DataFrame:
    """Deduplicate events and count transitions between page categories within a visit."""
    required = ["session_uuid", "event_at", "page_category"]
    deduplicated = (
        events.filter(all_not_null(*required))
        .select(*required, "event_uuid")
        .distinct()
    )
    counts = count_transitions(
        deduplicated, *required, tie_break=["event_uuid", "page_category"]
    )
    transitions = counts.toDF("from_category", "to_category", "transitions")
    return with_share(transitions, ["from_category"], "transitions")
