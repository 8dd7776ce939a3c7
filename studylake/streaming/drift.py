"""Update the tier centers incrementally from the click stream, without a nightly refit."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lag, lead, lit
from pyspark.sql.streaming import StreamingQuery

from studylake import feeds
from studylake.functions.columns import all_not_null
from studylake.functions.times import DAY, time_bucket_start, time_bucket
from studylake.operators.combine import create_literal_df
from studylake.operators.kmeans import WEIGHT_COLUMN, summarize_clusters
from studylake.operators.membership import apply_bloom_filter
from studylake.operators.records import parse_and_rename_records
from studylake.plans.features.accesses import TOTAL, USER
from studylake.plans.tiers.model import STORED_TIERS, TierModel
from studylake.streaming.runner import StreamJob, StreamRun
from studylake.streaming.tables import BatchStateStore, KeyedTable
from studylake.streaming.tiers import starting_counts
from studylake.workspace import cached

# Histogram deltas: ``users`` is the change, effective from ``period``, in the number of users who
# have this total and last clicked in period ``active``.
_USER_COUNTS_SCHEMA = f"period bigint, {TOTAL} bigint, active bigint, users bigint"
_USERS_SCHEMA = f"{USER} string, {TOTAL} bigint, period bigint"
_STEPS_SCHEMA = (
    "period bigint, prediction int, tier string, center double, weight double"
)
# Smaller weights fall below the numeric precision of the sums.
_MIN_WEIGHT = 1e-9


class DriftingTiers(StreamJob):
    """Streaming k-means with one update step per arrival-time period that contains clicks.

    Each user is one point at their current total, with a weight multiplied by ``decay`` for each
    period since their last click. Users from the lake are treated as last active just before the
    first period. A step moves each center to the weighted mean of its users. The latest period's
    step is recomputed as more lines arrive, so the centers are independent of batch boundaries.
    A line that arrives after its period has closed is counted in the latest period.

    Each batch looks up only its own users and updates a small histogram of totals, on which the
    steps are computed. The current model is saved to ``model_path`` for scoring.
    """

    def __init__(
        self,
        run: StreamRun,
        events: DataFrame,
        model: TierModel = STORED_TIERS,
        decay: float = 0.9,
        period_seconds: int = DAY,
    ) -> None:
        if not 0 <= decay <= 1:
            raise ValueError(f"decay must lie between 0 and 1, not {decay}")
        super().__init__(run)
        self.model = model
        self.decay = decay
        self.period_seconds = period_seconds
        self.model_path = f"{run.output}/tiers.json"
        self._lake_counts = run.spark.read.schema(_USERS_SCHEMA).parquet(
            starting_counts(run, events)
        )
        self._users = KeyedTable(
            run.spark, f"{run.output}/users", _USERS_SCHEMA, [USER]
        )
        self._census = BatchStateStore(
            run.spark, f"{run.output}/census", _USER_COUNTS_SCHEMA
        )
        self._steps = KeyedTable(
            run.spark, f"{run.output}/steps", _STEPS_SCHEMA, ["period", "prediction"]
        )

    def start(self, lines: DataFrame) -> StreamingQuery:
        schema = feeds.CLICKS.only("studentId_clientType")
        clicks = parse_and_rename_records(lines, schema, keep=["received_at"]).filter(
            all_not_null(USER)
        )
        return self.run.start(clicks.writeStream.foreachBatch(self._take))

    def result(self) -> DataFrame:
        """Return each tier's center and total user weight after each period."""
        steps = self._steps.read()
        period_start = time_bucket_start(col("period"), self.period_seconds).alias(
            "period_start"
        )
        return steps.select(period_start, *steps.columns[1:])

    def _take(self, clicks: DataFrame, batch_id: int) -> None:
        state = self._census.note(batch_id - 1) or {
            "open": None,
            "centers": self.model.centers,
        }
        arrival_period = time_bucket(col("received_at"), self.period_seconds)
        period = greatest(arrival_period, lit(state["open"]).cast("bigint")).alias(
            "period"
        )
        with cached(
            clicks.groupBy(USER, period).agg(count(lit(1)).alias(TOTAL))
        ) as counts:
            periods = sorted(
                row.period for row in counts.select("period").distinct().collect()
            )
            histogram = self._census.rows(batch_id - 1)
            if periods and state["open"] is None:
                state |= {"open": periods[0], "lake": periods[0] - 1}
                lake_period = lit(state["lake"])
                histogram = histogram.union(
                    self._lake_counts.select(lake_period, TOTAL, lake_period, lit(1))
                )
            with cached(
                self._running_totals(counts, state.get("lake"), batch_id)
            ) as totals:
                self._users.upsert(
                    totals.filter("is_last").select(USER, TOTAL, "period"), batch_id
                )
                histogram = self._census.store(
                    self._moved(histogram, totals, state["open"]), batch_id
                )
        self._census.store_note(
            self._step(histogram, state, periods, batch_id), batch_id
        )

    def _running_totals(
        self, counts: DataFrame, lake_period: int | None, batch_id: int
    ) -> DataFrame:
        """Return each user's running total per period with new clicks, along with the previous
        total and period."""
        lake_counts = apply_bloom_filter(self._lake_counts, counts, [USER])
        stored_totals = lake_counts.withColumn(
            "period", lit(lake_period).cast("bigint")
        ).union(self._users.read(as_of=batch_id - 1, near=counts))
        latest_totals = stored_totals.groupBy(USER).agg(
            *(F.max(name).alias(name) for name in (TOTAL, "period"))
        )
        combined = latest_totals.selectExpr("*", "false AS is_new").unionByName(
            counts.selectExpr("*", "true AS is_new")
        )
        user_window = Window.partitionBy(USER).orderBy("period", "is_new")
        running_total = F.sum(TOTAL).over(user_window)
        return combined.select(
            USER,
            "period",
            "is_new",
            running_total.alias(TOTAL),
            (running_total - col(TOTAL)).alias("total_before"),
            lag("period").over(user_window).alias("period_before"),
            lead("period").over(user_window).isNull().alias("is_last"),
        ).filter("is_new")

    def _moved(
        self, histogram: DataFrame, totals: DataFrame, open_period: int | None
    ) -> DataFrame:
        """Move each user to the histogram bin of their new total and compact closed periods."""
        deltas = totals.selectExpr(
            "period", f"stack(2, total_before, period_before, -1, {TOTAL}, period, 1)"
        )
        period = greatest("period", lit(open_period).cast("bigint")).alias("period")
        within_cutoff = histogram.union(deltas).filter(
            col(TOTAL).between(1, self.model.cutoff)
        )
        merged = within_cutoff.groupBy(period, TOTAL, "active").agg(
            F.sum("users").alias("users")
        )
        return merged.filter("users != 0")

    def _step(
        self, histogram: DataFrame, state: dict, periods: list[int], batch_id: int
    ) -> dict:
        """Run one k-means step per period, starting at the open period. Return the state before
        the last step."""
        model, steps = replace(self.model, centers=tuple(state["centers"])), []
        for period in sorted({state["open"], *periods}) if periods else []:
            state = state | {"open": period, "centers": model.centers}
            bins = histogram.filter(col("period") <= period).groupBy(TOTAL, "active")
            weight = F.sum("users") * F.pow(lit(self.decay), period - col("active"))
            points = bins.agg(weight.alias(WEIGHT_COLUMN)).filter(
                col(WEIGHT_COLUMN) > _MIN_WEIGHT
            )
            clusters = summarize_clusters(points, [TOTAL], model.prediction())
            centers_and_weights = [
                (
                    (clusters[index].mean[0], clusters[index].size)
                    if index in clusters
                    else (center, 0.0)
                )
                for index, center in enumerate(model.centers)
            ]
            model = replace(
                model, centers=tuple(center for center, _ in centers_and_weights)
            )
            steps += [
                (period, index, name, *centers_and_weights[index])
                for index, name in enumerate(model.names)
            ]
        self._steps.upsert(
            create_literal_df(self.run.spark, steps, _STEPS_SCHEMA), batch_id
        )
        if steps:
            model.save(self.run.spark, self.model_path)
        return state
