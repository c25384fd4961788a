"""Entry points that replay a data directory through each streaming job in three deliveries, stopping after each."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.datasets import (
    read_customer_master,
    read_declared,
    read_table,
    create_scratch_warehouse,
)
from tillhouse.entities import ORDERS, RETURNS
from tillhouse.operators.batches import split_by_arrival
from tillhouse.operators.cleaning import drop_metadata
from tillhouse.operators.spread import bytes_per_task
from tillhouse.sources.archive import unpack_archive
from tillhouse.storage.scratch import materialized, temporary_path
from tillhouse.streaming import landing, orders, returns
from tillhouse.streaming.replay import replay
from tillhouse.streaming.sinks import Sink


def stream_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landing files exactly once as they arrive, and return file and row counts for each raw table."""
    sink = Sink(create_scratch_warehouse(spark))
    with temporary_path(spark, "landing") as path:
        for delivery_df in split_by_arrival(
            read_table(spark, data_dir, "landing_files"), "modified_at"
        ):
            landing.load_arrivals(
                sink, unpack_archive(delivery_df, path)
            ).awaitTermination()
    return landing.get_ingestion_totals(sink.warehouse)


def stream_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream cleaned order lines into the silver table and quarantine rejected rows."""
    return _replay_and_read_table(
        spark, data_dir, orders.clean_orders, orders.SILVER_TABLE
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily revenue KPI table from the raw order stream."""
    return _replay_and_read_table(
        spark,
        data_dir,
        orders.track_daily_revenue,
        orders.DAILY_TABLE,
        _get_in_memory_batch_bytes(spark),
    )


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw order stream so that resent rows do not inflate revenue."""
    return _replay_and_read_table(
        spark,
        data_dir,
        orders.drop_resent_orders,
        orders.DISTINCT_TABLE,
        _get_in_memory_batch_bytes(spark),
    )


def stream_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming orders to the customer master and maintain weekly revenue per city."""
    with materialized(
        read_customer_master(spark, data_dir).select("customer_id", "city"), "cities"
    ) as cities_df:
        return _replay_and_read_table(
            spark,
            data_dir,
            partial(orders.track_city_revenue, customers=cities_df),
            orders.CITY_TABLE,
        )


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each buyer's running lifetime value as orders stream in."""
    return _replay_and_read_table(
        spark, data_dir, orders.track_buyer_totals, orders.BUYERS_TABLE
    )


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the order feed's data quality over sliding seven-day windows of ingestion time."""
    return _replay_and_read_table(
        spark, data_dir, orders.track_feed_quality, orders.QUALITY_TABLE
    )


def stream_returns_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming returns to streaming order lines, then append returns with no order in the match window."""
    sink = Sink(create_scratch_warehouse(spark))
    replay(
        partial(returns.match_returns, sink),
        *(read_declared(spark, data_dir, entity) for entity in (RETURNS, ORDERS))
    )
    returns.append_unmatched_returns(sink.warehouse)
    return drop_metadata(sink.warehouse.read(returns.MATCHES_TABLE))


def _get_in_memory_batch_bytes(spark: SparkSession) -> int:
    """Return the batch size in bytes that fills one task per core, for jobs that hold a whole batch in memory."""
    return bytes_per_task(spark) * spark.sparkContext.defaultParallelism


def _replay_and_read_table(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[Sink, DataFrame], StreamingQuery],
    table: str,
    batch_bytes: int | None = None,
) -> DataFrame:
    sink = Sink(create_scratch_warehouse(spark))
    replay(
        partial(job, sink),
        read_declared(spark, data_dir, ORDERS),
        batch_bytes=batch_bytes,
    )
    return drop_metadata(sink.warehouse.read(table))
