"""Spark session configuration for wide cycle tables, and helpers for running concurrent jobs on one session."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

WIDE_ROW_CONF = {
    # Whole-stage codegen for 81 columns exceeds the JVM's 8000-byte JIT limit; per-operator code is four times faster.
    "spark.sql.codegen.maxFields": "64",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
DEFAULT_CONF = WIDE_ROW_CONF | {
    # A batch of this size fits in the CPU cache during columnar-to-row conversion.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Split join partitions skewed by a large well, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Additional settings for small tables on a single machine.
SMALL_DATA_CONF = {
    # Cycle data compresses about 20x, so 256 KB is enough to justify a task.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Per-well output has one directory per well. List many directories per task instead of one.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def configure_session(spark: SparkSession, small_data: bool = False) -> SparkSession:
    """Apply ``DEFAULT_CONF`` to a running session without overriding explicitly set values."""
    return _set_defaults(
        spark, DEFAULT_CONF | SMALL_DATA_CONF if small_data else DEFAULT_CONF
    )


def configure_for_wide_rows(spark: SparkSession) -> SparkSession:
    """Apply only ``WIDE_ROW_CONF``, which affects code generation but not results or shuffles."""
    return _set_defaults(spark, WIDE_ROW_CONF)


@contextmanager
def temporary_defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply ``settings`` for the duration of the block without overriding explicitly set values."""
    added = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    _set_defaults(spark, added)
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


def _set_defaults(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def start_session(name: str = "wellcycle") -> SparkSession:
    """Get or create a session with the project defaults. The master and resources come from ``spark-submit``."""
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Capturing the Python call site costs several JVM calls per column expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    return configure_session(
        SparkSession.builder.appName(name).config(map=settings).getOrCreate()
    )


def submit(
    spark: SparkSession, pool: ThreadPoolExecutor, action: Callable, *args: object
) -> Future:
    """Submit an action to the thread pool, propagating the caller's job group and scratch scope."""
    return pool.submit(
        copy_context().run, inheritable_thread_target(spark)(action), *args
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently to make use of idle cores, and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [submit(spark, pool, action) for action in actions]
        return [future.result() for future in futures]
