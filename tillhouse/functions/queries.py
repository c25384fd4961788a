"""Queries that apply each column function to a data directory, showing real inputs alongside the results."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import (
    read_cleaned,
    read_declared,
    read_raw,
    read_table,
    create_scratch_warehouse,
)
from tillhouse.entities import CUSTOMERS, ORDERS, PRODUCTS, RETURNS
from tillhouse.functions import dates, documents, money, numbers, text
from tillhouse.functions.names import source_columns
from tillhouse.operators.cleaning import Entity

EXPRESS_GIFT = {"shipping": {"method": "express"}, "tags": ["gift"]}


def clean_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the customer IDs on order lines and convert null placeholders to null."""
    return _select_raw_and_cleaned(
        spark, data_dir, ORDERS, "customer_id", text.clean_string
    )


def lower_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customer emails and convert them to lowercase."""
    return _select_raw_and_cleaned(spark, data_dir, CUSTOMERS, "email", text.lower_case)


def upper_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean product `is_active` flags and convert them to uppercase."""
    return _select_raw_and_cleaned(
        spark, data_dir, PRODUCTS, "is_active", text.upper_case
    )


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customer names and convert them to title case."""
    return _select_raw_and_cleaned(
        spark, data_dir, CUSTOMERS, "full_name", text.title_case
    )


def yes_no_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse product `is_active` flags as booleans."""
    return _select_raw_and_cleaned(
        spark, data_dir, PRODUCTS, "is_active", text.yes_no_flag
    )


def parse_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order line unit prices as doubles."""
    return _select_raw_and_cleaned(
        spark, data_dir, ORDERS, "unit_price", numbers.parse_number
    )


def parse_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order line quantities as integers, without applying defaults."""
    return _select_raw_and_cleaned(
        spark, data_dir, ORDERS, "quantity", numbers.parse_integer
    )


def parse_date_dayfirst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order dates as timestamps, treating ambiguous dates as day-first."""
    return _select_raw_and_cleaned(
        spark, data_dir, ORDERS, "order_date", dates.parse_date_dayfirst
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse return dates as timestamps, treating ambiguous dates as month-first."""
    return _select_raw_and_cleaned(
        spark, data_dir, RETURNS, "return_date", RETURNS.rules["return_date"]
    )


def calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp and calendar date of each cleaned order line."""
    orders_df = read_cleaned(spark, data_dir, ORDERS)
    return orders_df.select(
        "order_id", "order_date", dates.calendar_day("order_date").alias("order_day")
    )


def processing_time(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2025, 2, 1, 8)
) -> DataFrame:
    """Return cleaned order lines with their ingestion time and the constant processing time `now`."""
    orders_df = read_cleaned(spark, data_dir, ORDERS)
    return orders_df.select(
        "order_id", "_ingested_at", dates.timestamp_literal(now).alias("_silver_at")
    )


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round refunds to cents, with ties to even."""
    returns_df = read_cleaned(spark, data_dir, RETURNS)
    return returns_df.select(
        "return_id",
        "refund_amount",
        money.round_half_even(F.col("refund_amount")).alias("rounded"),
    )


def round_half_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round refunds to cents, with ties away from zero."""
    returns_df = read_cleaned(spark, data_dir, RETURNS)
    return returns_df.select(
        "return_id",
        "refund_amount",
        money.round_half_up(F.col("refund_amount")).alias("rounded"),
    )


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned order line's net revenue with its unit price, quantity and discount."""
    return read_cleaned(spark, data_dir, ORDERS).select(
        "order_id", "unit_price", "quantity", "discount_pct", "net_revenue"
    )


def margin_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned product's margin with its sell and cost prices."""
    return read_cleaned(spark, data_dir, PRODUCTS).select(
        "product_id", "sell_price", "cost_price", "margin_pct"
    )


def row_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every raw order row as a JSON document, and read fields back from the stored documents."""
    warehouse = create_scratch_warehouse(spark)
    raw_df = read_raw(spark, data_dir, ORDERS)
    column_names = source_columns(raw_df.columns)
    warehouse.replace(
        "bronze.order_documents",
        raw_df.select(documents.row_to_json(column_names).alias("raw_data")),
    )
    fields = {
        name: F.variant_get("raw_data", f"$['{name}']", "string")
        for name in column_names
    }
    return warehouse.read("bronze.order_documents").select(
        F.to_json("raw_data").alias("raw_data"),
        *(fields[name].alias(name) for name in ("order_id", "unit_price", "status")),
        sum(field.isNull().cast("int") for field in fields.values()).alias(
            "null_fields"
        ),
    )


def json_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the email and delivery zone from each raw customer document as strings."""
    document = F.col("document")
    raw_json = F.col("raw_data")
    return documents.with_parsed_json(
        _read_raw_records(spark, data_dir, CUSTOMERS), "raw_data"
    ).select(
        "record_id",
        documents.json_field(document, "email", source_text=raw_json).alias("email"),
        documents.json_field(document, "address", "zone", source_text=raw_json).alias(
            "zone"
        ),
    )


def filter_json_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order ID and unit price of raw order documents whose status is exactly 'completed'."""
    document = F.col("document")
    raw_json = F.col("raw_data")
    return documents.find_documents(
        _read_raw_records(spark, data_dir, ORDERS), "raw_data", {"status": "completed"}
    ).select(
        "record_id",
        documents.json_field(document, "order_id", source_text=raw_json).alias(
            "order_id"
        ),
        documents.json_field(document, "unit_price", source_text=raw_json).alias(
            "unit_price"
        ),
    )


def json_containment(
    spark: SparkSession, data_dir: str, fragment: object = EXPRESS_GIFT
) -> DataFrame:
    """Find raw documents that contain a JSON fragment. The default matches gifts with express shipping."""
    matched_df = documents.find_documents(
        read_table(spark, data_dir, "raw_records"), "raw_data", fragment
    )
    return matched_df.select("record_id", "entity")


def _select_raw_and_cleaned(
    spark: SparkSession,
    data_dir: str,
    entity: Entity,
    column_name: str,
    rule: Callable[[Column], Column],
) -> DataFrame:
    raw_df = read_declared(spark, data_dir, entity)
    return raw_df.select(
        entity.key[0],
        F.col(column_name).alias("raw_value"),
        rule(F.col(column_name)).alias(column_name),
    )


def _read_raw_records(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return read_table(spark, data_dir, "raw_records").filter(
        F.col("entity") == entity.name
    )
