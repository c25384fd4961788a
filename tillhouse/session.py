"""Spark session configuration, concurrent job submission and size estimation."""

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates more classes than the default codegen cache holds. Artifact isolation would
    # recompile them for every streaming query, since each runs in its own session.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Approximate cost of opening a landing file, as the number of bytes that could be decoded in the same time.
FILE_OPEN_BYTES = 128 << 10
# Number of tiny files that cost as much to read as one default-sized partition.
_FILES_PER_TASK = 1024

_SETTINGS_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one. If `master` is omitted, spark-submit determines it."""
    if active := SparkSession.getActiveSession():
        return active
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that are not already set in the session."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session on the same SparkContext, copying the config from `spark` and applying `overrides`."""
    new_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


@contextmanager
def job_pool(spark: SparkSession, width: int = 8) -> Iterator[Callable[..., Future]]:
    """Yield `submit(func, *args)`, which runs independent Spark jobs concurrently on up to `width` threads.

    On exit, wait for all jobs to finish and raise the first error in submission order.
    """
    futures = []
    with ThreadPoolExecutor(width) as pool:

        def submit(func: Callable, *args: object) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(func), *args))
            return futures[-1]

        yield submit
        for future in futures:
            future.result()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_scan_tasks(spark: SparkSession, num_files: int, total_bytes: int) -> int:
    """Estimate how many tasks should read a set of files, based on Spark's file scan settings.

    Spark's file open cost would create one task, each with its own output files, for every 32 small files.
    Opening a file costs time but no memory, so the partition size limits only a task's bytes, not its file count.
    """
    sql_conf = spark._jsparkSession.sessionState().conf()
    min_bytes_per_task = max(sql_conf.filesOpenCostInBytes(), 1)
    scan_cost_bytes = total_bytes + num_files * min(min_bytes_per_task, FILE_OPEN_BYTES)
    target_parallelism = min(
        scan_cost_bytes // min_bytes_per_task, spark.sparkContext.defaultParallelism
    )
    min_tasks = math.ceil(
        total_bytes / sql_conf.filesMaxPartitionBytes() + num_files / _FILES_PER_TASK
    )
    return max(min_tasks, target_parallelism, 1)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether `rows` is within `spark.sql.autoBroadcastJoinThreshold`, so that Spark would broadcast it."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def source_bytes(rows: DataFrame) -> int:
    """Return the total size of the source files for `rows`. Unlike `estimate_size_bytes`, joins do not inflate it."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    relation_nodes = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    sizes = (node.relation().sizeInBytes() for node in relation_nodes)
    unknown_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return sum(size for size in sizes if size != unknown_size)
