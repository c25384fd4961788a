"""Exactly-once streaming writes to warehouse tables.

Spark may replay a micro-batch after a restart. Each table commits the batch ID atomically with
the batch's rows, which makes the writes idempotent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.merge import merge_into, upsert_batch
from tillhouse.session import default_settings
from tillhouse.storage.warehouse import Batch, Warehouse

# Arbitrarily late rows must be processed, so state never expires. RocksDB keeps it off the JVM heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Sink:
    """Starts streaming queries that write their output and checkpoints to a warehouse.

    With a trigger `interval` such as '1 minute', a query runs until stopped. Without one, it processes all
    available data and terminates, which suits scheduled jobs.
    """

    warehouse: Warehouse
    interval: str | None = None

    def start(
        self,
        df: DataFrame,
        feed: str,
        write_batch: Callable[[DataFrame, Batch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume the query identified by `feed`, passing each micro-batch to `write_batch`."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.warehouse.root}/streams/{feed}")
            .trigger(**trigger)
            .foreachBatch(
                lambda batch_df, batch_id: write_batch(batch_df, Batch(feed, batch_id))
            )
        )
        with default_settings(df.sparkSession, _STATE_STORE_CONFIG):
            return writer.start()

    def keep_current(
        self, aggregate_df: DataFrame, table: str, keys: Sequence[str]
    ) -> StreamingQuery:
        """Materialize a streaming aggregate as a table by upserting the groups updated in each batch."""

        def write_batch(batch_df: DataFrame, batch: Batch) -> None:
            if not self._is_replay(table, batch_df, batch):
                upsert_batch(self.warehouse, table, batch_df, keys, batch)

        return self.start(aggregate_df, table, write_batch, "update")

    def append(self, table: str, df: DataFrame, batch: Batch) -> None:
        """Append a batch to a table unless it is already committed. `df` is evaluated once in either case."""
        if not self._is_replay(table, df, batch):
            self.warehouse.append(table, df, batch)

    def merge(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame],
        batch: Batch,
    ) -> None:
        """Merge a batch into a table using `merge_into`, with the same replay handling as `append`."""
        if not self._is_replay(table, df, batch):
            merge_into(self.warehouse, table, df, keys, resolve, batch)

    def _is_replay(self, table: str, df: DataFrame, batch: Batch) -> bool:
        """Return whether the batch is already committed and, if so, evaluate it with a no-op write.

        A replayed batch must still be evaluated for Spark to update its state store and row counts.
        """
        is_committed = self.warehouse.has_batch(table, batch)
        if is_committed:
            df.write.format("noop").mode("append").save()
        return is_committed
