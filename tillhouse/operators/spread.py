"""Shuffles that scale the partition count with input size to keep per-task memory bounded.

Spark sizes tasks by compressed bytes and caps their number at `spark.sql.shuffle.partitions`. An order
line takes about ten bytes on disk, but hundreds in a task's hash tables and sort buffers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import source_bytes

BYTES_PER_TASK_KEY = "spark.tillhouse.bytesPerTask"


def bytes_per_task(spark: SparkSession) -> int:
    """Return the target on-disk input size, in bytes, for one join or aggregation task."""
    return int(spark.conf.get(BYTES_PER_TASK_KEY, str(4 << 20)))


def estimate_task_count(*dfs: DataFrame) -> int:
    """Estimate the number of tasks needed from the total source file size of `dfs`."""
    return max(
        -(-sum(map(source_bytes, dfs)) // bytes_per_task(dfs[0].sparkSession)), 1
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_tasks: int | None = None
) -> DataFrame:
    """Repartition `df` for a join, aggregation or window on `keys`. Input that fits in one task is unchanged."""
    num_tasks = num_tasks or estimate_task_count(df)
    if num_tasks == 1:
        return df
    return df.repartition(
        max(num_tasks, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def group_within_partitions(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by `keys` and input partition for a partial aggregation over nearly unique keys.

    Spark's own partial aggregation holds all keys of an input partition at once. Both keep hot keys distributed.
    """
    group_cols = [*keys, "_piece"]
    return repartition_by_keys(
        df.withColumn("_piece", F.spark_partition_id()), group_cols
    ).groupBy(*group_cols)
