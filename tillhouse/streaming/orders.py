"""Streaming jobs that consume raw order lines.

None of these jobs uses a watermark: rows can arrive months late and a few are dated decades ahead, so a
watermark would drop valid data. Results are independent of batch boundaries and arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.entities import ORDERS, UNKNOWN_CUSTOMER
from tillhouse.functions.dates import calendar_day
from tillhouse.functions.money import add_subtotals, as_amount, subtotal
from tillhouse.operators.accounting import CountingFilter
from tillhouse.operators.joins import union_all
from tillhouse.plans.kpis import buyer_totals
from tillhouse.plans.run import Run
from tillhouse.quality.quarantine import quarantine_table_name
from tillhouse.storage.warehouse import Batch
from tillhouse.streaming.sinks import Sink

SILVER_TABLE = "silver.orders"
DISTINCT_TABLE = "bronze.distinct_orders"
DAILY_TABLE = "gold.daily_revenue_summary"
CITY_TABLE = "gold.weekly_city_revenue"
BUYERS_TABLE = "gold.buyer_totals"
QUALITY_TABLE = "audit.order_feed_quality"


def clean_orders(sink: Sink, raw: DataFrame) -> StreamingQuery:
    """Append cleaned order lines to silver, quarantine rejected rows, and write one audit row per batch."""
    run = Run(sink.warehouse)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        counting_filter = CountingFilter(ORDERS.typed(batch_df), ORDERS.accepted)
        sink.append(
            SILVER_TABLE, run.stamped(counting_filter.rows, "_silver_at"), batch
        )
        sink.append(
            quarantine_table_name(ORDERS),
            run.stamped(ORDERS.rejects(batch_df), "_quarantined_at"),
            batch,
        )
        run.record_batch(SILVER_TABLE, counting_filter.counts(), batch)

    return sink.start(raw, SILVER_TABLE, write_batch)


def drop_resent_orders(sink: Sink, raw: DataFrame) -> StreamingQuery:
    """Append deduplicated raw order lines, regardless of how late the duplicates arrive."""
    deduped_df = _deduplicate_stream(raw.select(*ORDERS.columns))
    return sink.start(
        deduped_df,
        DISTINCT_TABLE,
        lambda df, batch: sink.append(DISTINCT_TABLE, df, batch),
        "update",
    )


def track_daily_revenue(sink: Sink, raw: DataFrame) -> StreamingQuery:
    """Incrementally update the daily KPI table, tracking each day's distinct order IDs in streaming state."""
    revenue = F.col("net_revenue")
    status = F.col("status")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        daily_df = batch_df.groupBy("order_date").agg(
            F.count("order_id").alias("total_orders"),
            subtotal(revenue).alias("gross_revenue"),
            subtotal(F.when(status == "completed", revenue)).alias("completed_revenue"),
            F.count_if(status == "cancelled").alias("cancelled_orders"),
        )
        _add_to_totals(
            sink,
            DAILY_TABLE,
            daily_df,
            ["order_date"],
            ["gross_revenue", "completed_revenue"],
            batch,
        )

    orders_df = (
        ORDERS.clean(raw)
        .withColumn("order_date", calendar_day("order_date"))
        .dropna(subset=["order_date"])
    )
    new_orders_df = _deduplicate_stream(orders_df.select("order_date", "order_id"))
    events_df = union_all(
        [new_orders_df, orders_df.select("order_date", status, revenue)]
    )
    return sink.start(events_df, DAILY_TABLE, write_batch, "update")


def track_city_revenue(
    sink: Sink, raw: DataFrame, customers: DataFrame
) -> StreamingQuery:
    """Incrementally update weekly revenue by customer city. Weeks start on Monday.

    Each batch is pre-aggregated by customer and week to reduce skew in the join with the customer master,
    then added to the stored totals.
    """
    keys = ["city", "week_start"]
    cities_df = customers.select("customer_id", "city").dropna()

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        weekly_df = batch_df.groupBy("customer_id", "week_start").agg(
            F.count("*").alias("order_rows"),
            subtotal(F.col("net_revenue")).alias("revenue"),
        )
        enriched_df = weekly_df.join(cities_df, "customer_id").drop("customer_id")
        _add_to_totals(sink, CITY_TABLE, enriched_df, keys, ["revenue"], batch)

    week_start = F.trunc(calendar_day("order_date"), "week").alias("week_start")
    orders_df = (
        ORDERS.clean(raw)
        .select("customer_id", week_start, "net_revenue")
        .dropna(subset=["week_start"])
    )
    return sink.start(orders_df, CITY_TABLE, write_batch)


def track_buyer_totals(sink: Sink, raw: DataFrame) -> StreamingQuery:
    """Maintain each buyer's running lifetime value, including buyers missing from the customer master."""
    return sink.keep_current(
        buyer_totals(ORDERS.clean(raw)), BUYERS_TABLE, ["customer_id"]
    )


def track_feed_quality(sink: Sink, raw: DataFrame) -> StreamingQuery:
    """Count rejected, undated and unknown-customer rows over sliding seven-day windows of ingestion time."""
    is_valid = F.col("kept")
    flags_df = ORDERS.typed(raw, keep=["_ingested_at"]).select(
        "_ingested_at",
        ORDERS.accepted.alias("kept"),
        F.col("order_date").isNull().alias("undated"),
        (F.col("customer_id") == UNKNOWN_CUSTOMER).alias("unknown"),
    )
    windowed_df = flags_df.groupBy(
        F.window("_ingested_at", "7 days", "1 day").alias("window_start")
    ).agg(
        F.count("*").alias("rows_in"),
        F.count_if(~is_valid).alias("bad_rows"),
        F.count_if(is_valid & F.col("undated")).alias("undated_rows"),
        F.count_if(is_valid & F.col("unknown")).alias("unknown_customer_rows"),
        (F.count_if(~is_valid) / F.count("*")).alias("reject_rate"),
    )
    metrics_df = windowed_df.withColumn(
        "window_start", calendar_day("window_start.start")
    )
    return sink.keep_current(metrics_df, QUALITY_TABLE, ["window_start"])


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires update output mode.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas partial aggregation combines
    them before the shuffle. A row is new if and only if its earliest and latest batch timestamps are equal.
    """
    flagged_df = (
        df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    return flagged_df.filter("is_new").drop("is_new")


def _add_to_totals(
    sink: Sink,
    table: str,
    df: DataFrame,
    keys: list[str],
    money_cols: list[str],
    batch: Batch,
) -> None:
    """Add counts and `money_cols` subtotals to a table's running totals, storing exact subtotals as metadata."""
    subtotal_cols = {name: f"_{name}" for name in money_cols}
    metric_cols = df.drop(*keys).columns
    amounts = {name: as_amount(F.col(subtotal_cols[name])) for name in money_cols}

    def aggregate_totals(combined_df: DataFrame) -> DataFrame:
        totals_df = combined_df.groupBy(*keys).agg(
            *(
                F.sum(name).alias(name)
                for name in metric_cols
                if name not in money_cols
            ),
            *(
                add_subtotals(F.col(name)).alias(name)
                for name in subtotal_cols.values()
            ),
        )
        return totals_df.withColumns(amounts).select(
            *keys, *metric_cols, *subtotal_cols.values()
        )

    sink.merge(
        table,
        df.withColumnsRenamed(subtotal_cols).withColumns(amounts),
        keys,
        aggregate_totals,
        batch,
    )
