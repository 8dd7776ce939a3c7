"""Monitor the streams for bad records that the plain ingest stores silently."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, to_date, when
from pyspark.sql.streaming import StreamingQuery

from studylake import feeds
from studylake.operators.records import (
    BLANK,
    BROKEN,
    PAYLOAD,
    DeclaredSchema,
    parse_and_rename_records,
)
from studylake.streaming.runner import StreamJob, StreamRun
from studylake.streaming.tables import AppendOnlyTable, KeyedTable
from studylake.streaming.windows import is_on_time
from studylake.workspace import cached

LINE_STATUSES = ("broken", "undated", "late", "early", "on_time")


class FeedHealth(StreamJob):
    """Counts lines by feed, arrival date and status, and quarantines blank or malformed lines."""

    def __init__(self, run: StreamRun) -> None:
        super().__init__(run)
        counts_ddl = ", ".join(
            f"{name} bigint" for name in ("line_count", *LINE_STATUSES)
        )
        self.counts = KeyedTable(
            run.spark,
            f"{run.output}/counts",
            f"feed string, received_date date, {counts_ddl}",
            keys=["feed", "received_date"],
        )
        self.quarantine = AppendOnlyTable(
            run.spark,
            f"{run.output}/quarantine",
            "feed string, line_id bigint, received_at timestamp_ntz, payload string",
        )

    def start(
        self, session_lines: DataFrame, follow_lines: DataFrame
    ) -> StreamingQuery:
        classified = _classify_lines(
            session_lines, "sessions", feeds.SESSIONS
        ).unionByName(_classify_lines(follow_lines, "follows", feeds.FOLLOWS))
        return self.run.start(classified.writeStream.foreachBatch(self._record))

    def result(self) -> DataFrame:
        return self.counts.read(self.run.last_batch())

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        status = col("verdict")
        with cached(batch_df) as lines:
            self.quarantine.append(
                lines.filter(status == "broken").drop("verdict"), batch_id
            )
            counts = lines.groupBy(
                "feed", to_date("received_at").alias("received_date")
            ).agg(
                count(lit(1)).alias("line_count"),
                *(count_if(status == name).alias(name) for name in LINE_STATUSES),
            )
            self.counts.add(counts, batch_id)


def _classify_lines(lines: DataFrame, feed: str, schema: DeclaredSchema) -> DataFrame:
    keep_columns = ["line_id", "received_at", PAYLOAD]
    records = parse_and_rename_records(
        lines, schema.only(schema.date_column), keep_columns, status="line_status"
    )
    event_time = col(schema.stored_date_column)
    is_malformed = col("line_status").isin(BLANK, BROKEN)
    status = (
        when(is_malformed, "broken")
        .when(event_time.isNull(), "undated")
        .when(is_on_time(event_time), "on_time")
        .when(event_time < col("received_at"), "late")
        .otherwise("early")
    )
    return records.select(
        lit(feed).alias("feed"),
        "line_id",
        "received_at",
        when(is_malformed, col(PAYLOAD)).alias(PAYLOAD),
        status.alias("verdict"),
    )
