"""Operators on time-ordered events per key: sessionization, transitions and as-of joins.

A window partitioned only by key would sort all rows of a hot key in one task. These operators also
partition by time bucket, and combine only per-bucket aggregates across a key's buckets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    last,
    lead,
    lit,
    max_by,
    spark_partition_id,
    struct,
    to_date,
    when,
)

from studylake.functions.columns import all_not_null
from studylake.functions.times import seconds, time_bucket
from studylake.workspace import materialize


def sessionize(
    df: DataFrame, key: str, time: str, label: str, gap_seconds: int
) -> DataFrame:
    """Split each key's events into sessions at inactivity gaps longer than ``gap_seconds``.

    Returns the key, a 1-based ``session_no``, ``started_at``, ``ended_at``, and the counts of
    ``events`` and distinct non-null ``labels``. Rows with a null key or time are ignored.
    """
    # Events in a bucket as wide as the gap always share a session, so they can be pre-aggregated.
    buckets_df = (
        df.filter(all_not_null(key, time))
        .groupBy(key, label, time_bucket(col(time), gap_seconds))
        .agg(
            F.min(time).alias("started_at"),
            F.max(time).alias("ended_at"),
            count(lit(1)).alias("events"),
        )
    )
    key_window = Window.partitionBy(key).orderBy("started_at")
    prev_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        col("started_at") > prev_end + seconds(gap_seconds), lit(True)
    )
    return (
        buckets_df.withColumn("opens", is_new_session.cast("int"))
        .withColumn("session_no", F.sum("opens").over(key_window))
        .groupBy(key, "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("events").alias("events"),
            count_distinct(label).alias("labels"),
        )
    )


def count_transitions(
    df: DataFrame, key: str, time: str, state: str, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Count transitions between consecutive non-null ``state`` values within each key.

    Rows are ordered by ``time``, then by ``tie_break`` with nulls last. Returns ``from_state``,
    ``to_state`` and ``transitions``. Uses equal-sized range partitions over the full sort order
    instead of time buckets, so that even a key with identical timestamps is split.
    """
    order_by = [time, *map(asc_nulls_last, tie_break)]
    # Range boundaries are sampled. Materializing keeps the partitions stable across task retries.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = df.repartitionByRange(num_partitions, key, *order_by)
    partition_window = Window.partitionBy(key, "slot").orderBy(*order_by)
    states_df = materialize(
        partitioned_df.withColumn("slot", spark_partition_id())
    ).select(
        key,
        "slot",
        lag(state).over(partition_window).alias("previous"),
        col(state).alias("state"),
        lead(state).over(partition_window).alias("next"),
    )
    boundaries_df = states_df.groupBy(key, "slot").agg(
        F.max(when(col("previous").isNull(), col("state"))).alias("first"),
        F.max(when(col("next").isNull(), col("state"))).alias("last"),
    )
    boundary_pairs_df = boundaries_df.select(
        "last", lead("first").over(Window.partitionBy(key).orderBy("slot"))
    )
    pairs_df = (
        states_df.select("state", "next")
        .union(boundary_pairs_df)
        .toDF("from_state", "to_state")
        .dropna()
    )
    return pairs_df.groupBy("from_state", "to_state").agg(
        count(lit(1)).alias("transitions")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    tolerance_seconds: int,
) -> DataFrame:
    """Join each left row to the key's latest right row at or before it, within the tolerance.

    The right columns are null for unmatched rows. Keys and times must not be null, ``right`` must
    be unique by key and time, and the join key must be the only column the two sides share.
    """
    right_cols = [name for name in right.columns if name != key]
    candidates_df = right.select(
        key,
        time_bucket(col(right_time), tolerance_seconds).alias("slot"),
        col(right_time).alias("time"),
        struct(*right_cols).alias("match"),
    )
    # A match is either in the same time bucket or the last row of the previous bucket.
    carryover_df = candidates_df.groupBy(key, (col("slot") + 1).alias("slot")).agg(
        F.max("time").alias("time"), max_by("match", "time").alias("match")
    )
    probe_df = left.select(
        key,
        time_bucket(col(left_time), tolerance_seconds).alias("slot"),
        col(left_time).alias("time"),
        struct(*left.columns).alias("probe"),
    )
    is_probe = col("probe").isNotNull()
    bucket_window = Window.partitionBy(key, "slot").orderBy("time", is_probe)
    latest_match = last("match", ignorenulls=True).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    in_tolerance = col("match")[right_time] >= col("time") - seconds(tolerance_seconds)
    return (
        candidates_df.unionByName(carryover_df)
        .unionByName(probe_df, allowMissingColumns=True)
        .withColumn("match", latest_match)
        .filter(is_probe)
        .select(
            "probe.*",
            *(when(in_tolerance, col("match")[c]).alias(c) for c in right_cols)
        )
    )


def join_first_event_after(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    anchor_time: str,
    event_time: str,
    inclusive: bool = False,
) -> DataFrame:
    """Left-join each anchor to the key's earliest ``event_time`` after it, with no time limit.

    ``anchors`` must have one row per key and is read three times, so pass a checkpointed
    DataFrame. If ``inclusive`` is set, an event at exactly the anchor time also matches.
    """
    event_ts = col(event_time)
    anchor_ts = col(anchor_time)
    anchor_times_df = anchors.select(key, anchor_time).dropna()
    valid_df = events.filter(all_not_null(key, event_time))
    event_days_df = valid_df.select(key, event_time, to_date(event_ts).alias("day"))
    # The match is either on the same day as the anchor or the first event of a later day.
    same_day_df = event_days_df.distinct().join(
        anchor_times_df.withColumn("day", to_date(anchor_ts)), [key, "day"]
    )
    daily_first_df = (
        event_days_df.groupBy(key, "day")
        .agg(F.min(event_ts).alias(event_time))
        .join(anchor_times_df, key)
    )
    earliest_df = (
        same_day_df.unionByName(daily_first_df)
        .filter(event_ts >= anchor_ts if inclusive else event_ts > anchor_ts)
        .groupBy(key)
        .agg(F.min(event_ts).alias(event_time))
    )
    return anchors.join(earliest_df, key, "left")
