"""Replay stored raw rows through a streaming job in arrival order, for backfills and testing."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.batches import split_by_arrival
from tillhouse.session import default_settings, job_pool
from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import temporary_path, write_parquet

# Micro-batches read whole files, so small batches require small files.
_ROWS_PER_FILE = 250_000


def replay(
    start_query: Callable[..., StreamingQuery],
    *dfs: DataFrame,
    num_deliveries: int = 3,
    batch_bytes: int | None = None,
) -> None:
    """Split each DataFrame into deliveries by consecutive `_ingested_at` ranges, and run the job after each delivery.

    `start_query` receives one stream per DataFrame, and its query must stop once it has caught up. Later runs resume
    from the checkpoint, like a scheduled job. A delivery larger than `batch_bytes` spans multiple micro-batches.
    """
    spark = dfs[0].sparkSession
    with temporary_path(spark, "replay") as path:
        folders = [Folder(spark, f"{path}/{index}") for index in range(len(dfs))]
        streams = []
        for folder, df in zip(folders, dfs, strict=True):
            # Write deliveries separately: a single partitioned write would sort all of each task's rows in memory.
            with job_pool(spark) as submit:
                for delivery_id, delivery_df in enumerate(
                    split_by_arrival(df, count=num_deliveries)
                ):
                    submit(
                        write_parquet,
                        delivery_df,
                        f"{folder.path}/waiting/{delivery_id}",
                        (),
                        _ROWS_PER_FILE,
                    )
            folder.create("inbox")
            reader = spark.readStream.schema(df.schema).option(
                "recursiveFileLookup", True
            )
            if batch_bytes:
                reader = reader.option("maxBytesPerTrigger", batch_bytes)
            streams.append(reader.parquet(f"{folder.path}/inbox"))
        for delivery_id in range(num_deliveries):
            for folder in folders:
                folder.move(f"waiting/{delivery_id}", f"inbox/{delivery_id}")
            # Spark cannot coalesce state partitions, so match the cluster's parallelism instead of the default 200.
            with default_settings(
                spark,
                {
                    "spark.sql.shuffle.partitions": str(
                        spark.sparkContext.defaultParallelism
                    )
                },
            ):
                query = start_query(*streams)
            query.awaitTermination()
