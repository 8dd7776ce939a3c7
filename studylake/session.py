"""Create the Spark session and run independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from operator import call
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8

# These can only be set when the application starts.
_STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # JDBC converts timestamps using the executor JVM's time zone.
    "spark.executorEnv.TZ": "UTC",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Compiled plans are reused across batches and restarts only if sessions share a class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# Cluster and caller settings override these defaults.
_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Some streams keep per-user state, which is too large for the executor heaps.
    _STATE_STORE_SETTING: f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_LOCAL_SETTINGS = {
    # By default each operator in each task zeroes a page of up to 64 MB, regardless of row count.
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": (
        "-Duser.timezone=UTC -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
    ),
    _STATE_STORE_SETTING: f"{_STATE_STORE_PACKAGE}.HDFSBackedStateStoreProvider",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with library settings. Master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for setting, value in _DEFAULTS.items():
        if not spark_conf.contains(setting):
            spark.conf.set(setting, value)
    return spark


def local_session(
    app_name: str,
    cores: int,
    memory: str = "8g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a local-mode session with one shuffle partition per core."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session(
        app_name, {**_LOCAL_SETTINGS, **local_conf, **(settings or {})}
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, with all tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def overriding(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. Streams started inside the block keep the override."""
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``job`` to each item in a thread pool, so that straggler tasks do not leave the
    cluster idle. Wait for all jobs and raise the first failure in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_jobs_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run zero-argument callables with :func:`run_concurrently`."""
    return run_concurrently(spark, call, jobs)
