"""Incrementally update each user's access count and tier from the clickstream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from studylake import feeds
from studylake.functions.columns import all_not_null
from studylake.operators.records import parse_and_rename_records
from studylake.plans.features.accesses import TOTAL, USER, count_features
from studylake.plans.tiers.model import STORED_TIERS, TierModel
from studylake.sources.files import Files
from studylake.streaming.runner import StreamJob, StreamRun
from studylake.streaming.tables import KeyedTable


def starting_counts(run: StreamRun, events: DataFrame) -> str:
    """Snapshot the lake's per-user counts on the stream's first run and return the snapshot path."""
    path = f"{run.output}/starting_counts"
    if not Files(run.spark).exists(f"{path}/_SUCCESS"):
        count_features(events).write.parquet(path, mode="overwrite")
    return path


class UserTiers(StreamJob):
    """Track the baseline and current access count and tier of each user seen in the stream.

    Baseline counts from the lake are read as a second source and seed the state in the first
    batch, so the cost of later batches depends only on their own clicks.
    """

    def __init__(
        self, run: StreamRun, events: DataFrame, model: TierModel = STORED_TIERS
    ) -> None:
        super().__init__(run)
        self.model = model
        self._counts_path = starting_counts(run, events)
        schema = f"{USER} string, count_before bigint, tier_before string, {TOTAL} bigint, tier string"
        self.table = KeyedTable(run.spark, f"{run.output}/users", schema, keys=[USER])

    def start(self, lines: DataFrame) -> StreamingQuery:
        reader = self.run.spark.readStream.schema(f"{USER} string, {TOTAL} bigint")
        baseline_counts = reader.parquet(self._counts_path).withColumn(
            "count_before", col(TOTAL)
        )
        clicks = (
            parse_and_rename_records(lines, feeds.CLICKS.only("studentId_clientType"))
            .filter(all_not_null(USER))
            .withColumns({TOTAL: lit(1), "count_before": lit(0)})
        )
        tier_columns = {
            "tier_before": self.model.tier("count_before"),
            "tier": self.model.tier(),
        }
        user_tiers = (
            baseline_counts.unionByName(clicks)
            .groupBy(USER)
            .agg(F.sum("count_before").alias("count_before"), F.sum(TOTAL).alias(TOTAL))
            .filter(col(TOTAL) > col("count_before"))
            .withColumns(tier_columns)
        )
        writer = user_tiers.writeStream.outputMode("update").foreachBatch(
            self.table.upsert
        )
        return self.run.start(writer)

    def result(self) -> DataFrame:
        return self.table.read()
