"""SparkSession configuration and execution helpers."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"

# These do not affect results. Externally created sessions keep their settings unless passed to `apply_sql_settings`.
SQL_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # A high-volume station skews joins to dimensions that are too large to broadcast. Split skewed partitions
    # even when the next operator could have reused the join's partitioning.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark's default timestamp type (INT96) has no Parquet statistics, which prevents data skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile larger methods, so wide stages such as the 40-feature projection run faster
    # without whole-stage codegen.
    METHOD_LIMIT_SETTING: "8000",
}

# Optional settings, most of which cannot be changed after the session starts.
STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One micro-batch of the real-time pipeline uses more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_sql_settings(spark: SparkSession) -> SparkSession:
    """Apply the recommended SQL settings to an existing session."""
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def compilable_stages(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit generated method size so stages too wide to JIT-compile skip whole-stage codegen.

    A limit already set on the session takes precedence.
    """
    if spark.conf.get(METHOD_LIMIT_SETTING, None):
        yield
        return
    spark.conf.set(METHOD_LIMIT_SETTING, SQL_SETTINGS[METHOD_LIMIT_SETTING])
    try:
        yield
    finally:
        spark.conf.unset(METHOD_LIMIT_SETTING)


def build_session(
    app_name: str = "dryspell",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured session. If `master` is omitted, it comes from the cluster configuration."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **SQL_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a large shuffle, which is at least the default parallelism."""
    num_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    num_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", num_partitions
    )
    return max(int(num_partitions), spark.sparkContext.defaultParallelism)


def compute_task_count(
    spark: SparkSession, num_items: int, max_items_per_task: int
) -> int:
    """Return the task count needed to stay within `max_items_per_task`, rounded up to a multiple of the core count."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * math.ceil(num_items / (num_cores * max_items_per_task))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. For a stored table, this is the total size of its files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that small writes don't leave the cluster idle.

    Waits for all steps to finish, then returns their results or raises the first error in argument order.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
