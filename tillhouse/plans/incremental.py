"""Incremental updates to the daily KPI table between full refreshes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import ORDERS
from tillhouse.functions.dates import calendar_day, calendar_month
from tillhouse.operators.merge import upsert_batch
from tillhouse.plans.gold import DAILY_REVENUE
from tillhouse.plans.kpis import daily_revenue
from tillhouse.storage.warehouse import Batch, Warehouse

ORDERS_TABLE = "silver.orders_by_month"
DAILY_TABLE = f"{DAILY_REVENUE.table}_incremental"


def apply_order_batch(
    warehouse: Warehouse, raw_orders: DataFrame, batch: Batch
) -> None:
    """Append a batch to the orders table and recompute the affected days, regardless of their age.

    This is idempotent: each table commits the batch ID with its rows, so a retry after a failure at any point
    completes the remaining writes, and a completed batch is skipped.
    """
    if warehouse.has_batch(DAILY_TABLE, batch):
        return
    partition_cols = {
        "_batch": F.lit(batch.number),
        "order_month": calendar_month("order_date"),
    }
    batch_df = ORDERS.clean(raw_orders, keep=["_ingested_at"]).withColumns(
        partition_cols
    )
    warehouse.append(
        ORDERS_TABLE,
        batch_df.hint("rebalance", "order_month"),
        batch,
        partition_by=list(partition_cols),
    )

    # Distinct days and months are few enough to collect. As literals, they enable partition pruning by month.
    orders = warehouse.read(ORDERS_TABLE)
    day = F.unix_date(calendar_day("order_date"))
    month = F.unix_date("order_month")
    days, months = (
        orders.filter(F.col("_batch") == batch.number)
        .agg(F.collect_set(day), F.collect_set(month))
        .first()
    )
    affected_orders = orders.filter(month.isin(months) & day.isin(days))
    updates_df = daily_revenue(
        affected_orders, F.max("_ingested_at").alias("last_loaded_at")
    )
    upsert_batch(warehouse, DAILY_TABLE, updates_df, ["order_date"], batch)
