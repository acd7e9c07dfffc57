"""Spark session configuration and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Spark 4.1 assumes a union preserves its inputs' partitioning, but loses it if an input reuses
# a shuffle. A downstream join then fails, and an aggregation returns duplicate keys.
REQUIRED_SETTINGS = {"spark.sql.unionOutputPartitioning": "false"}

# Without concurrent writers, Spark sorts and spills all of a task's rows in a partitioned write.
_MAX_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_WRITERS = 16
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# These settings affect performance and the handling of skewed join keys, but not results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join, which avoids sorting, if every build-side partition is below this.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike the default INT96, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM won't JIT-compile a larger method; parsing all tables' changes at once generates one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Together these let a stream reuse its compiled code across micro-batches and runs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "bindery",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with the recommended settings, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {}), **REQUIRED_SETTINGS}
    return builder.config(map=merged_settings).getOrCreate()


def apply_required_settings(spark: SparkSession) -> None:
    """Apply required settings to an existing session and enable concurrent writers if unset."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    if spark.conf.get(_MAX_CONCURRENT_WRITERS_SETTING, None) is None:
        spark.conf.set(_MAX_CONCURRENT_WRITERS_SETTING, _OPEN_WRITERS)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each action's shuffle files as soon as the action finishes.

    Otherwise shuffle files from successive steps accumulate until the next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def arrow_batches_of(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Temporarily limit Arrow batch size; a batch ends with the row that reaches ``max_bytes``.

    Several copies of each batch are held off-heap on the executor, where they cannot be spilled.
    """
    previous_value = spark.conf.get(_ARROW_BATCH_BYTES_SETTING)
    spark.conf.set(_ARROW_BATCH_BYTES_SETTING, max_bytes)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, previous_value)


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised. They inherit the caller's
    scratch scope and job group, so cancelling the caller cancels them too.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
