"""Deduplication, upserts into stored tables, and table diffs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.running import top_n_per_group
from tillhouse.session import is_broadcastable, get_shuffle_partitions
from tillhouse.storage.scratch import materialized
from tillhouse.storage.warehouse import Batch, Warehouse

_COPIES_PER_TASK = 100_000


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted by the `order_by` columns descending with nulls last."""
    return top_n_per_group(
        df, keys, [F.desc_nulls_last(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def merge_into(
    warehouse: Warehouse,
    table: str,
    changes: DataFrame,
    keys: Sequence[str],
    resolve: Callable[[DataFrame], DataFrame],
    batch: Batch | None = None,
) -> None:
    """Upsert `changes` into a stored table that has one row per key.

    `resolve` reduces existing and incoming rows, which share a schema, to one row per key. For large
    tables, only files containing a changed key are rewritten. The output is clustered by key so later
    merges can skip files whose key ranges no longer change. The commit is atomic.
    """
    if warehouse.has_batch(table, batch):
        return
    if not warehouse.exists(table):
        warehouse.replace(table, resolve(changes), batch)
        return
    target = warehouse.read(table)
    if is_broadcastable(target):
        warehouse.replace(table, resolve(target.unionByName(changes)), batch)
        return
    with materialized(resolve(changes), "changes") as resolved:
        merge_key = F.struct(*keys).alias("key")
        matched = target.select(merge_key, "_metadata.file_path").join(
            resolved.select(merge_key), "key", "left_semi"
        )
        # This collects only file paths, and no more than Spark has already listed to plan the scan.
        files = [
            row.file_path for row in matched.select("file_path").distinct().collect()
        ]
        merged = resolve(
            warehouse.read(table, files).unionByName(resolved).repartitionByRange(*keys)
        )
        warehouse.rewrite(table, files, merged, batch)


def upsert_batch(
    warehouse: Warehouse, table: str, df: DataFrame, keys: Sequence[str], batch: Batch
) -> None:
    """Upsert a batch by key. The `_batch` column records which batch last wrote each row."""
    changes = df.withColumn("_batch", F.lit(batch.number).cast("bigint"))
    merge_into(
        warehouse,
        table,
        changes,
        keys,
        lambda combined: deduplicate_by_key(combined, keys, ["_batch"]),
        batch,
    )


def diff_tables(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the full-row 'insert' and 'delete' changes that turn `old` into `new`, accounting for duplicates."""
    deltas = old.withColumn("_surplus", F.lit(-1)).unionByName(
        new.withColumn("_surplus", F.lit(1))
    )
    net_deltas = deltas.groupBy(*old.columns).agg(F.sum("_surplus").alias("_surplus"))
    change_type = (
        F.when(F.col("_surplus") > 0, "insert").otherwise("delete").alias("change_type")
    )
    return repeat_rows(net_deltas, F.abs("_surplus"), "_copy").select(
        change_type, *old.columns
    )


def repeat_rows(df: DataFrame, num_copies: Column, index_col: str) -> DataFrame:
    """Repeat each row `num_copies` times, numbered from 1 in `index_col`. Large counts are chunked across tasks."""
    chunk_start = F.col("_first_copy")
    chunks = df.filter(num_copies > 0).withColumn(
        "_first_copy",
        F.explode(F.sequence(F.lit(1), num_copies, F.lit(_COPIES_PER_TASK))),
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    indices = F.sequence(
        chunk_start, F.least(chunk_start + (_COPIES_PER_TASK - 1), num_copies)
    )
    return repartitioned.withColumn(index_col, F.explode(indices)).drop("_first_copy")
