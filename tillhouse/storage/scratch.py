"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_broadcastable
from tillhouse.storage.folders import Folder, unique_name


def scratch_root(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tillhouse-{sc.applicationId}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path."""
    return f"{scratch_root(spark)}/{unique_name(purpose)}"


@contextmanager
def temporary_path(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique scratch path and delete it on exit."""
    path, cleanup = Folder(spark, scratch_root(spark)).new_child(purpose)
    try:
        yield path
    finally:
        cleanup()


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_rows: int | None = None,
) -> None:
    """Write Parquet to a path that must not exist. Callers track completion, so no _SUCCESS marker is written.

    If set, `file_rows` limits the number of records per file.
    """
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    if file_rows:
        writer = writer.option("maxRecordsPerFile", file_rows)
    writer.parquet(path, mode="errorifexists", partitionBy=list(partition_by) or None)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to scratch space and read them back, truncating lineage and giving Spark accurate size stats."""
    return materialize_at(rows, scratch_path(rows.sparkSession, purpose))


def materialize_if_large(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` unless they are small enough to broadcast, in which case recomputing is cheaper."""
    return rows if is_broadcastable(rows) else materialize(rows, purpose)


def superseding(purpose: str) -> Callable[[DataFrame], DataFrame]:
    """Return a `materialize` function for loops that deletes the previous result after writing each new one."""
    cleanups = []

    def checkpoint(rows: DataFrame) -> DataFrame:
        path, cleanup = Folder(
            rows.sparkSession, scratch_root(rows.sparkSession)
        ).new_child(purpose)
        materialized_df = materialize_at(rows, path)
        if cleanups:
            cleanups.pop()()
        cleanups.append(cleanup)
        return materialized_df

    return checkpoint


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize `rows` to a temporary path that is deleted on exit."""
    with temporary_path(rows.sparkSession, purpose) as path:
        yield materialize_at(rows, path)


def materialize_at(rows: DataFrame, path: str) -> DataFrame:
    """Materialize `rows` at `path`, which must not already exist."""
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` and unpersist on exit. Partitioning is preserved, and lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
