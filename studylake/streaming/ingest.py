"""Stream JSON lines into the lake with exactly-once semantics across restarts."""

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from studylake.functions.times import DATE_PARTS, add_date_parts
from studylake.operators.records import (
    DeclaredSchema,
    drop_blank_lines,
    parse_records,
    parse_and_rename_records,
)
from studylake.sources.files import Files
from studylake.sources.lake import Lake
from studylake.sources.snapshots import dated_path
from studylake.streaming.runner import BATCH_INTERVAL, StreamJob, StreamRun


class FolderIngest(StreamJob):
    """Appends one row per line to the run date's folder. A blank or malformed line produces a row
    of nulls. The same stream can be resumed with a later run date.

    Each batch is staged, given a marker file with its target folder, and then moved there. A batch
    interrupted after its marker is written is committed to that folder, whichever run resumes it.
    """

    def __init__(self, run: StreamRun, schema: DeclaredSchema, run_date: date) -> None:
        super().__init__(run)
        self.schema = schema
        self.folder = dated_path(run.output, run_date)

    def start(self, lines: DataFrame) -> StreamingQuery:
        writer = parse_records(lines, self.schema).writeStream.foreachBatch(
            self._append
        )
        return self.run.start(writer, layout=" by run date")

    def result(self) -> DataFrame:
        """Return the rows for this run date."""
        Files(self.run.spark).make_folder(self.folder)
        return self.run.spark.read.schema(self.schema.row_type).parquet(self.folder)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        fs = Files(self.run.spark)
        staging_path = f"{self.run.output}/_batch"
        batch_key = [self.run.stream_id(), batch_id]
        marker = json.loads(fs.read_note(f"{staging_path}/_mark") or "{}")
        if marker.get("batch") != batch_key:
            batch_df.write.parquet(staging_path, mode="overwrite")
            marker = {"batch": batch_key, "folder": self.folder}
            fs.write_note(f"{staging_path}/_mark", json.dumps(marker))
        fs.move_all(staging_path, marker["folder"], fs.find(staging_path, "*.parquet"))


class EventDateIngest(StreamJob):
    """Appends each non-blank line to its event date partition, however late it arrives."""

    def __init__(self, run: StreamRun, schema: DeclaredSchema) -> None:
        super().__init__(run)
        self.lake = Lake(run.spark, run.output, schema)

    def start(self, lines: DataFrame) -> StreamingQuery:
        schema = self.lake.schema
        records = parse_and_rename_records(drop_blank_lines(lines), schema)
        writer = add_date_parts(records, schema.stored_date_column).writeStream.format(
            "parquet"
        )
        return self.run.start(
            writer.partitionBy(*DATE_PARTS).option("path", self.run.output)
        )

    def result(self) -> DataFrame:
        return self.lake.read()


def stream_ingest(
    spark: SparkSession,
    name: str,
    schema: DeclaredSchema,
    lake_root: str,
    checkpoint_root: str,
    run_date: date | None = None,
    interval: str = BATCH_INTERVAL,
    drain: bool = False,
) -> StreamJob:
    """Streaming entry point: create the job that writes stream ``name`` under the lake root.

    If ``run_date`` is given, this run's rows go to ``<name>/YYYY/MM/DD``, and a restart may use a
    later date. Otherwise rows are partitioned by event date. Each name has its own checkpoint.
    """
    run = StreamRun(
        spark, f"{lake_root}/{name}", f"{checkpoint_root}/{name}", interval, drain
    )
    if run_date is None:
        return EventDateIngest(run, schema)
    return FolderIngest(run, schema, run_date)
