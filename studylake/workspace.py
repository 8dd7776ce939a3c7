"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Everything kept here can be read by every executor and outlives the loss of any of them.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from studylake.session import is_local, overriding
from studylake.sources.files import Files

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="studylake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return f"{checkpoint_dir.rstrip('/')}/studylake-{sc.applicationId}"


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write to Parquet so the optimizer has accurate size statistics.

    Use this for the lookup side of a join: Spark then broadcasts that side if it is small enough,
    and otherwise reshuffles both sides, which lets it split skewed partitions.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class ScratchSpace:
    """Context manager for a job's intermediate tables, which are deleted on exit.

    Each step's shuffle files are cleaned up as soon as its table is written, so peak disk usage
    depends on the largest step rather than the sum of all steps.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, ExitStack] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        for table in list(self._folders):
            self.drop(table)

    def write(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a temporary table and return a DataFrame that reads it."""
        spark, cleanup = self._spark, ExitStack()
        temp_dir = cleanup.enter_context(
            Files(spark).scratch_folder(get_shared_folder(spark))
        )
        with overriding(spark, _SHUFFLE_CLEANUP_CONF, "true"):
            rows.write.parquet(f"{temp_dir}/rows")
        table = spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows")
        self._folders[table] = cleanup
        return table

    def drop(self, table: DataFrame) -> None:
        """Delete a table that will not be read again."""
        self._folders.pop(table).close()

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a table from cleanup so the job's result can still read it after exit."""
        del self._folders[table]
        return table


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. This leaves no files behind, which
    suits the micro-batches of a long-running stream; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
