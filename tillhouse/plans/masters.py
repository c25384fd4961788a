"""Master tables with one current row per key, upserted from incoming batches, plus customer history.

Conflicts are resolved by taking a maximum, so results do not depend on batching, ordering or replays.
All functions expect cleaned rows that retain the `_ingested_at` column.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import CUSTOMERS, ORDERS, PRODUCTS, RETURNS
from tillhouse.functions.dates import calendar_month
from tillhouse.operators.cleaning import Entity
from tillhouse.operators.merge import deduplicate_by_key, merge_into
from tillhouse.operators.running import (
    last_preceding_value,
    preceding_count,
    with_running_aggregates,
)
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

_CUSTOMER_FIELDS = ("full_name", "email", "city", "signup_date", "tier")
_PRODUCT_TIE_BREAK = (
    "product_name",
    "category",
    "cost_price",
    "sell_price",
    "stock_qty",
    "supplier",
    "is_active",
)
_LINE_TIE_BREAK = (
    "status",
    "order_date",
    "customer_id",
    "quantity",
    "unit_price",
    "discount_pct",
)
_RETURN_TIE_BREAK = (
    "status",
    "return_date",
    "refund_amount",
    "order_id",
    "product_id",
    "reason",
)


def current_order_lines(orders: DataFrame) -> DataFrame:
    """Return the latest row per (order_id, product_id), so duplicate and corrected lines count once."""
    return deduplicate_by_key(orders, ORDERS.key, ("_ingested_at", *_LINE_TIE_BREAK))


def current_products(products: DataFrame) -> DataFrame:
    """Return the latest row per product_id."""
    return deduplicate_by_key(
        products, PRODUCTS.key, ("_ingested_at", *_PRODUCT_TIE_BREAK)
    )


def current_returns(returns: DataFrame) -> DataFrame:
    """Return the latest row per return_id, so a return whose status changed counts once."""
    return deduplicate_by_key(
        returns, RETURNS.key, ("_ingested_at", *_RETURN_TIE_BREAK)
    )


def product_versions(products: DataFrame) -> DataFrame:
    """Deduplicate products to one row per product_id and ingestion timestamp."""
    return deduplicate_by_key(
        products, (*PRODUCTS.key, "_ingested_at"), _PRODUCT_TIE_BREAK
    )


def current_customers(customers: DataFrame) -> DataFrame:
    """Return each field's latest non-null value per customer_id, so partial updates preserve existing values."""
    merged_df = _merge_customer_fields(_timestamp_customer_fields(customers))
    return merged_df.select("customer_id", *_CUSTOMER_FIELDS, "first_seen", "last_seen")


def _timestamp_customer_fields(customers: DataFrame) -> DataFrame:
    """Add an ingestion timestamp per field, so a late-arriving older batch cannot overwrite newer values."""
    ingested_at = F.col("_ingested_at")
    return customers.select(
        "customer_id",
        *_CUSTOMER_FIELDS,
        ingested_at.alias("first_seen"),
        ingested_at.alias("last_seen"),
        *(ingested_at.alias(f"_{name}_at") for name in _CUSTOMER_FIELDS),
    )


def _merge_customer_fields(dated: DataFrame) -> DataFrame:
    latest = {
        name: F.max(F.when(F.col(name).isNotNull(), F.struct(f"_{name}_at", name)))
        for name in _CUSTOMER_FIELDS
    }
    return dated.groupBy("customer_id").agg(
        *(value[name].alias(name) for name, value in latest.items()),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *(value[f"_{name}_at"].alias(f"_{name}_at") for name, value in latest.items()),
    )


class MasterTable(NamedTuple):
    """A master table definition: `prepare` maps cleaned rows to its schema; `resolve` deduplicates them by key."""

    table: str
    entity: Entity
    resolve: Callable[[DataFrame], DataFrame]
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df

    def merge(self, warehouse: Warehouse, raw_df: DataFrame) -> None:
        """Clean and upsert a batch of raw rows. The table is left unchanged if the merge fails partway."""
        updates_df = self.prepare(self.entity.clean(raw_df, keep=["_ingested_at"]))
        merge_into(warehouse, self.table, updates_df, self.entity.key, self.resolve)


ORDER_LINE_MASTER = MasterTable("master.order_lines", ORDERS, current_order_lines)
PRODUCT_MASTER = MasterTable("master.products", PRODUCTS, current_products)
RETURN_MASTER = MasterTable("master.returns", RETURNS, current_returns)
CUSTOMER_MASTER = MasterTable(
    "master.customers", CUSTOMERS, _merge_customer_fields, _timestamp_customer_fields
)


def build_customer_history(customers: DataFrame) -> DataFrame:
    """Build SCD Type 2 history of city and tier as contiguous [valid_from, valid_to) periods, the last open-ended."""
    states = customers.groupBy(
        "customer_id", F.col("_ingested_at").alias("valid_from")
    ).agg(F.max(F.struct("city", "tier")).alias("state"))
    window_args = (["customer_id"], ["valid_from"], calendar_month("valid_from"))
    lagged_df = with_running_aggregates(
        states, *window_args, previous=last_preceding_value(F.col("state"))
    )
    changes = lagged_df.filter(~F.col("state").eqNullSafe(F.col("previous"))).drop(
        "previous"
    )
    periods = with_running_aggregates(
        materialize(changes, "periods"), *window_args, earlier=preceding_count()
    )
    period_ends = periods.select(
        "customer_id",
        (F.col("earlier") - 1).alias("earlier"),
        F.col("valid_from").alias("valid_to"),
    )
    return periods.join(period_ends, ["customer_id", "earlier"], "left").select(
        "customer_id",
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        "state.city",
        "state.tier",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
