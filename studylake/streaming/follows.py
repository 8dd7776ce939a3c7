"""Streaming jobs over follow events, in which a student follows a subject."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, desc, lit, window
from pyspark.sql.streaming import StreamingQuery

from studylake import feeds
from studylake.functions.columns import all_not_null
from studylake.functions.times import DAY
from studylake.operators.ranking import top_k_per_group
from studylake.streaming.runner import StreamJob, StreamRun
from studylake.streaming.tables import AppendOnlyTable
from studylake.streaming.windows import (
    EVENT_TIME,
    WindowedJob,
    event_time_to_utc,
    parse_watermarked_records,
)

_FOLLOW_KEY = ("student_id", "subject_id")


class UniqueFollows(StreamJob):
    """Emits each follow with non-null keys once, if it arrives within a day of its event time.

    Deduplication state is retained only as long as a duplicate could still arrive on time.
    """

    def __init__(self, run: StreamRun) -> None:
        super().__init__(run)
        schema = "StudentId string, SubjectId int, FollowDate timestamp_ntz"
        self.table = AppendOnlyTable(run.spark, run.output, schema)

    def start(self, lines: DataFrame) -> StreamingQuery:
        # dropDuplicates would shuffle every duplicate of a follow to one task, whereas partial
        # aggregation combines them first. All rows in a batch share the batch timestamp, so a
        # follow is new if and only if its min and max timestamps are equal.
        deduplicated = (
            parse_watermarked_records(lines, feeds.FOLLOWS, tolerance=DAY)
            .filter(all_not_null(*_FOLLOW_KEY))
            .withColumn("seen_at", current_timestamp())
            .groupBy(*_FOLLOW_KEY, EVENT_TIME)
            .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        )
        new_follows = deduplicated.filter("is_new").select(
            *_FOLLOW_KEY, event_time_to_utc(EVENT_TIME)
        )
        writer = new_follows.toDF(*feeds.FOLLOWS.types).writeStream.outputMode("update")
        return self.run.start(writer.foreachBatch(self.table.append))

    def result(self) -> DataFrame:
        return self.table.read(self.run.last_batch()).drop("batch")


class TrendingSubjects(WindowedJob):
    """Ranks the top subjects by distinct followers in 24-hour windows sliding every six hours."""

    schema = "window_start timestamp_ntz, ranking int, subject_id int, followers bigint"

    def __init__(self, run: StreamRun, k: int = 5) -> None:
        super().__init__(run)
        self.k = k

    def aggregate(self, lines: DataFrame) -> DataFrame:
        follows = parse_watermarked_records(lines, feeds.FOLLOWS).filter(
            all_not_null(*_FOLLOW_KEY)
        )
        return follows.groupBy(
            window(EVENT_TIME, "24 hours", "6 hours"), *_FOLLOW_KEY
        ).count()

    def open_groups(self, state: DataFrame) -> DataFrame:
        return state.select("key.*", "value.count")

    def finish(self, groups: DataFrame) -> DataFrame:
        window_start = event_time_to_utc("window.start").alias("window_start")
        follower_counts = groups.groupBy(window_start, "subject_id").agg(
            count(lit(1)).alias("followers")
        )
        order_by = [desc("followers"), "subject_id"]
        return top_k_per_group(follower_counts, ["window_start"], order_by, self.k)
