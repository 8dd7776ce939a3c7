"""Build features from the click events in a data directory and materialize them for reuse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from studylake import feeds
from studylake.plans.features.accesses import FEATURE_TABLE_NAME, TOTAL, count_features
from studylake.plans.loads.batch import Destination, run_batch
from studylake.sources.snapshots import SnapshotStore
from studylake.sources.tables import STORED_RUN_DATE, read_table, table_path
from studylake.workspace import checkpoint, new_temp_path


def build_user_features(
    spark: SparkSession, data_dir: str, features: Sequence[str] = (TOTAL,)
) -> DataFrame:
    """Compute the given features for every user and checkpoint the result."""
    return checkpoint(
        count_features(read_table(spark, data_dir, "page_events"), features)
    )


def store_feature_table(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> SnapshotStore:
    """Write the full feature table to a new temporary lake as the ``STORED_RUN_DATE`` snapshot."""
    destination = Destination(spark, STORED_RUN_DATE, new_temp_path(spark, "lake"))
    clicks_path = table_path(data_dir, "page_events")
    run_batch(
        "pivot",
        clicks_path,
        FEATURE_TABLE_NAME,
        destination,
        schema=feeds.CLICKS,
        max_files=max_files,
    )
    return destination.snapshots(FEATURE_TABLE_NAME)
