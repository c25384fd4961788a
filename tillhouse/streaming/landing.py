"""Streaming ingestion of landing files into the bronze layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.accounting import CountingFilter
from tillhouse.operators.joins import union_all
from tillhouse.plans.bronze import FILES_TABLE
from tillhouse.plans.run import Run
from tillhouse.session import job_pool
from tillhouse.sources.landing import (
    IN_PROGRESS_UPLOAD_PATTERN,
    LandingFolder,
    filter_loadable_files,
)
from tillhouse.sources.reader import (
    DecodedFiles,
    decode_files,
    get_original_names,
    align_column_names,
)
from tillhouse.storage.scratch import temporary_path
from tillhouse.storage.warehouse import Batch, Warehouse
from tillhouse.streaming.sinks import Sink

LANDING_BATCHES_TABLE = "audit.landing_batches"


def load_arrivals(
    sink: Sink, landing: LandingFolder, max_bytes_per_batch: int = 1 << 40
) -> StreamingQuery:
    """Append each file's records to its bronze table exactly once, evolving the schema to add new columns.

    Each file's load status is appended to `FILES_TABLE`, and unreadable files do not fail the query. Empty files
    and files whose names start with '_' or '.' do not trigger a micro-batch, but are included in the next one.
    """
    warehouse = sink.warehouse
    run = Run(sink.warehouse)

    def assign_batch_files(batch_df: DataFrame, batch: Batch) -> DataFrame:
        """Record the batch's file list once so replays are deterministic. Empty files can load again once non-empty."""
        missed_by_stream = F.col("size_bytes") == 0
        if not landing.skip_uploads:
            missed_by_stream |= F.col("file_path").rlike(IN_PROGRESS_UPLOAD_PATTERN)
        files_df = batch_df.unionByName(
            landing.listing(run.spark).filter(missed_by_stream)
        )
        files_df = files_df.withColumn("is_empty", F.col("size_bytes") == 0)
        if warehouse.exists(LANDING_BATCHES_TABLE):
            files_df = files_df.join(
                warehouse.read(LANDING_BATCHES_TABLE),
                ["file_path", "is_empty"],
                "left_anti",
            )
        new_files_df = filter_loadable_files(files_df, landing.depth).dropDuplicates(
            ["file_path"]
        )
        warehouse.append(
            LANDING_BATCHES_TABLE,
            new_files_df.withColumn("batch", F.lit(batch.number)),
            batch,
        )
        return warehouse.read(LANDING_BATCHES_TABLE).filter(
            F.col("batch") == batch.number
        )

    def append_to_bronze(decoded: DecodedFiles, name: str, batch: Batch) -> None:
        table, existing_names = f"bronze.{name}", ()
        if warehouse.exists(table):
            existing_df = warehouse.read(table)
            existing_names = get_original_names(existing_df).values()
            aligned_df = align_column_names(existing_df, decoded.feeds[name].columns)
            # Rename an existing 'Email' column when 'email' arrives, so column names do not depend on arrival order.
            if aligned_df.columns != existing_df.columns:
                warehouse.replace(table, aligned_df)
        row_counter = CountingFilter(decoded.records(name, beside=existing_names))
        sink.append(table, run.stamped(row_counter.rows, "_ingested_at"), batch)
        run.record_batch(table, row_counter.counts(), batch)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with temporary_path(run.spark, "decoded") as path, job_pool(
            run.spark
        ) as submit:
            decoded = DecodedFiles(
                run.spark, decode_files(assign_batch_files(batch_df, batch)), path
            )
            submit(warehouse.append, FILES_TABLE, decoded.files(), batch)
            for feed in decoded.feeds.values():
                if feed.files_loaded:
                    submit(append_to_bronze, decoded, feed.name, batch)

    return sink.start(
        landing.arrivals(run.spark, max_bytes_per_batch), "landing", process_batch
    )


def get_ingestion_totals(warehouse: Warehouse) -> DataFrame:
    """Return each table's cumulative loaded and failed file counts, along with its actual row count."""
    if not warehouse.exists(FILES_TABLE):
        return warehouse.spark.createDataFrame(
            [],
            "table_name string, files_loaded long, files_failed long, rows_stored long",
        )
    bronze_dfs = [
        warehouse.read(table).select(
            F.lit(table.removeprefix("bronze.")).alias("table_name"),
            F.lit(1).alias("rows"),
        )
        for table in warehouse.tables("bronze")
    ]
    return (
        union_all(
            [
                warehouse.read(FILES_TABLE).select(
                    "table_name", "loaded", F.lit(0).alias("rows")
                ),
                *bronze_dfs,
            ]
        )
        .groupBy("table_name")
        .agg(
            F.count_if("loaded").alias("files_loaded"),
            F.count_if(~F.col("loaded")).alias("files_failed"),
            sum_or_zero(F.col("rows")).alias("rows_stored"),
        )
    )
