"""Parquet tables written incrementally by streaming micro-batches.

Spark replays the last batch after a failure. All writes here are idempotent: each starts from the
previous batch's state and overwrites any earlier attempt at the same batch.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from studylake.operators.combine import create_empty_df
from studylake.operators.membership import apply_bloom_filter
from studylake.sources.files import Files
from studylake.workspace import cached

# Number of snapshots a keyed table retains. Concurrent readers have this many batches to finish.
_RETAINED_COMMITS = 8


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table partitioned by batch ID."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, rows: DataFrame, batch: int) -> None:
        rows.write.parquet(f"{self.path}/batch={batch}", mode="overwrite")

    def read(self, as_of: int) -> DataFrame:
        """Return the rows up to and including batch ``as_of``, with their ``batch`` column."""
        schema = f"{self.schema}, batch bigint"
        if as_of < 0:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .filter(col("batch") <= as_of)
        )


@dataclass(frozen=True)
class ProvisionalTable:
    """A table whose latest rows may still change: ``final`` rows are appended once, while
    ``provisional`` rows are stored separately and fully overwritten."""

    spark: SparkSession
    path: str
    schema: str

    @property
    def final(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.path}/final", self.schema)

    def complete(self, provisional: DataFrame, batch: int) -> DataFrame:
        """Write the provisional rows for ``batch`` and return the full table as of that batch."""
        path = f"{self.path}/provisional"
        provisional.write.parquet(path, mode="overwrite")
        finalized = self.final.read(batch).drop("batch")
        return finalized.unionByName(self.spark.read.schema(self.schema).parquet(path))


@dataclass(frozen=True)
class BatchStateStore:
    """A small set of state rows and JSON metadata passed from each batch to the next. Writes
    alternate between two directories, so a replayed batch can still read its input."""

    spark: SparkSession
    path: str
    schema: str

    def rows(self, batch: int) -> DataFrame:
        if batch < 0:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}-{batch % 2}")

    def note(self, batch: int) -> dict:
        if batch < 0:
            return {}
        return json.loads(Files(self.spark).read_note(f"{self.path}-{batch % 2}/_note"))

    def store(self, rows: DataFrame, batch: int) -> DataFrame:
        rows.write.parquet(f"{self.path}-{batch % 2}", mode="overwrite")
        return self.rows(batch)

    def store_note(self, metadata: dict, batch: int) -> None:
        """Write the batch's metadata. Call after :meth:`store`, which overwrites the directory."""
        Files(self.spark).write_note(
            f"{self.path}-{batch % 2}/_note", json.dumps(metadata)
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, maintained by batch upserts.

    Each batch writes its changed rows as a new part, and reads take the latest row for each key.
    An older part is compacted into the new one only when later changes reach half its size, so
    both the rewrites per row and the number of parts grow logarithmically.

    Commit files in the table list its parts, so :meth:`open` needs no job or checkpoint.
    Part directories that no retained commit references are reused.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        if not (commits := _read_commits(spark, path)):
            raise FileNotFoundError(f"there is no keyed table at {path}")
        return cls(
            spark, path, commits[max(commits)]["schema"], commits[max(commits)]["keys"]
        )

    def upsert(self, rows: DataFrame, batch: int) -> None:
        """Insert or replace ``rows``, which must contain at most one row per key."""
        commits = _read_commits(self.spark, self.path)
        if max(commits, default=-1) not in (batch - 1, batch):
            raise ValueError(
                f"batch {batch} does not follow the last one of {self.path}"
            )
        parts = list(commits[batch - 1]["parts"]) if batch else []
        used_names = {
            name for commit in commits.values() for name, _ in commit["parts"]
        }
        part_name = next(
            f"part-{index}" for index in count() if f"part-{index}" not in used_names
        )

        with cached(rows.withColumn("batch", lit(batch).cast("bigint"))) as changes:
            row_count, parts_to_compact = changes.count(), []
            while parts and parts[-1][1] <= 2 * row_count:
                parts_to_compact.append(parts.pop())
                row_count += parts_to_compact[-1][1]
            if parts_to_compact:
                merged = self._newest(
                    self._versions(parts_to_compact).unionByName(changes)
                )
                merged.write.parquet(f"{self.path}/{part_name}", mode="overwrite")
                row_count = self._versions([(part_name, row_count)]).count()
            elif row_count:
                changes.write.parquet(f"{self.path}/{part_name}", mode="overwrite")
        parts += [(part_name, row_count)] if row_count else []
        commit = {
            "batch": batch,
            "schema": self.schema,
            "keys": list(self.keys),
            "parts": parts,
        }
        commit_path = f"{self.path}/_commits/{batch % _RETAINED_COMMITS}.json"
        Files(self.spark).write_note(commit_path, json.dumps(commit))

    def add(self, increments: DataFrame, batch: int) -> None:
        """Add the values in ``increments`` to those stored under the same keys."""
        sums = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in self.keys
        ]
        with cached(increments.groupBy(*self.keys).agg(*sums)) as deltas:
            existing = self.read(as_of=batch - 1, near=deltas).withColumn(
                "changed", lit(False)
            )
            totals = (
                existing.unionByName(deltas.withColumn("changed", lit(True)))
                .groupBy(*self.keys)
                .agg(*sums, F.max("changed").alias("changed"))
            )
            self.upsert(totals.filter("changed").drop("changed"), batch)

    def read(
        self, as_of: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest snapshot, or the snapshot for the retained batch ``as_of``.

        If ``near`` is given, prefilter the scan with a Bloom filter on its keys. The result may
        include a few false positives.
        """
        commits = _read_commits(self.spark, self.path)
        batch = max(commits, default=-1) if as_of is None else as_of
        if batch < 0 or not commits[batch]["parts"]:
            return create_empty_df(self.spark, self.schema)
        versions = self._versions(commits[batch]["parts"])
        if near is not None:
            versions = apply_bloom_filter(versions, near, self.keys)
        return (
            self._newest(versions) if commits[batch]["parts"][1:] else versions
        ).drop("batch")

    def _versions(self, parts: Sequence[tuple[str, int]]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, batch bigint")
        return reader.parquet(*(f"{self.path}/{name}" for name, _ in parts))

    def _newest(self, versions: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*versions.columns), "batch").alias("newest")
        return versions.groupBy(*self.keys).agg(latest_row).select("newest.*")


def _read_commits(spark: SparkSession, path: str) -> dict[int, dict]:
    """Return a keyed table's retained commits by batch ID, skipping partially written files."""
    fs = Files(spark)
    contents = (
        fs.read_note(f"{path}/{name}") for name in fs.find(path, "_commits/*.json")
    )
    commits = (json.loads(content) for content in contents if content.endswith("]}"))
    return {commit["batch"]: commit for commit in commits}
