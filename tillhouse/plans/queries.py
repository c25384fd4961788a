"""Batch jobs, each run on a data directory against a new warehouse. Results are read back from storage."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import (
    raw_schema,
    read_cleaned,
    read_raw,
    read_table,
    restore_landing,
    create_scratch_run,
    create_scratch_warehouse,
)
from tillhouse.entities import CUSTOMERS, ORDERS, PRODUCTS, RETURNS
from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.documents import document_text, json_field, members
from tillhouse.functions.names import DOCUMENT_COLUMN
from tillhouse.operators.batches import split_by_arrival
from tillhouse.operators.cleaning import Entity, drop_metadata
from tillhouse.operators.joins import union_all
from tillhouse.operators.merge import diff_tables
from tillhouse.plans import gold, kpis, masters
from tillhouse.plans.audit import LOG_TABLE
from tillhouse.plans.incremental import DAILY_TABLE, apply_order_batch
from tillhouse.plans.run import Run, Step
from tillhouse.plans.silver import read_layer, refresh_silver
from tillhouse.sources.archive import unpack_archive
from tillhouse.sources.landing import SEMI_STRUCTURED, filter_loadable_files
from tillhouse.sources.reader import UnreadableFileError
from tillhouse.storage.jdbc import JdbcStore
from tillhouse.storage.scratch import scratch_path
from tillhouse.storage.warehouse import Batch, Warehouse

_AUDIT_COLUMNS = ("layer", "table_name", "rows_in", "rows_out", "bad_rows")
_COMPLETED_ORDERS_SQL = """
    WITH completed AS (
        SELECT _source_file, raw_data:order_id::string AS order_id, raw_data:customer_id::string AS customer_id,
            raw_data:unit_price::string AS unit_price
        FROM {orders} WHERE raw_data:status::string = 'completed'
    ), known AS (
        SELECT /*+ REBALANCE */ raw_data:customer_id::string AS customer_id, count(*) AS records,
            max(raw_data:email::string) AS email
        FROM {customers} GROUP BY 1
    )
    SELECT _source_file, order_id, customer_id, unit_price, coalesce(records, 0) AS customer_records, email
    FROM completed LEFT JOIN known USING (customer_id)
"""
_EMPTY_DOCUMENTS_SQL = (
    "(SELECT NULL::string AS _source_file, NULL::variant AS raw_data LIMIT 0)"
)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build typed order lines with net revenue, rejecting lines missing an order, product or price."""
    return _build_silver_entity(spark, data_dir, ORDERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build typed products with their margin, rejecting rows missing an ID or name."""
    return _build_silver_entity(spark, data_dir, PRODUCTS)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customers with normalised names, emails, cities, tiers and dates, rejecting rows missing an ID."""
    return _build_silver_entity(spark, data_dir, CUSTOMERS)


def silver_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build typed returns, rejecting rows missing an ID, order or valid date."""
    return _build_silver_entity(spark, data_dir, RETURNS)


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four silver tables and return their input, output and rejected row counts."""
    run = create_scratch_run(spark)
    refresh_silver(run, read_raw=partial(read_raw, spark, data_dir))
    return run.audit.entries().select(*_AUDIT_COLUMNS)


def daily_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue and cancellations per day."""
    return _build_kpi(spark, data_dir, gold.DAILY_REVENUE)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units and revenue per product, including unsold products."""
    return _build_kpi(spark, data_dir, gold.PRODUCT_SALES)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines, spend, last order date and returns per customer, including those without orders."""
    return _build_kpi(spark, data_dir, gold.CUSTOMER_VALUE)


def city_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers, orders and revenue per city."""
    return _build_kpi(spark, data_dir, gold.CITY_REVENUE)


def return_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returns and refunds per reason and status."""
    return _build_kpi(spark, data_dir, gold.REFUNDS)


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the five KPI tables from stored silver tables and return their audit rows with control totals."""
    run = _refresh_from_raw(spark, data_dir, gold.KPIS)
    built_kpis = [kpi for kpi in gold.KPIS if kpi.table not in run.problems]
    totals = gold.control_totals(run.warehouse, built_kpis)
    return (
        run.audit.entries()
        .join(totals, "table_name")
        .select(*_AUDIT_COLUMNS, "amount_total")
    )


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four revenue KPI tables and return the top three rows of each as JSON."""
    return gold.previews(
        _refresh_from_raw(spark, data_dir, gold.REVENUE_KPIS).warehouse
    )


def gold_changes(
    spark: SparkSession,
    data_dir: str,
    previous_refresh: datetime = datetime(2024, 12, 1),
) -> DataFrame:
    """Return the deletes and inserts needed to update a customer value snapshot taken at `previous_refresh`."""
    input_dfs = [
        read_cleaned(spark, data_dir, entity) for entity in gold.CUSTOMER_VALUE.inputs
    ]
    previous_dfs = [
        df.filter(F.col("_ingested_at") < timestamp_literal(previous_refresh))
        for df in input_dfs
    ]
    return diff_tables(
        kpis.customer_value(*previous_dfs), kpis.customer_value(*input_dfs)
    )


def append_audit(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2025, 2, 1, 8)
) -> DataFrame:
    """Append entries for a silver refresh at `now` to an existing audit log and return the full log."""
    run = create_scratch_run(spark, clock=lambda: now)
    history = read_table(spark, data_dir, "audit_log")
    run.warehouse.replace(LOG_TABLE, history)
    refresh_silver(run, read_raw=partial(read_raw, spark, data_dir))
    return run.audit.entries().select(*history.columns)


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a raw products table with cleaned products, changing its schema, and query it by name."""
    warehouse = create_scratch_warehouse(spark)
    raw_df = read_raw(spark, data_dir, PRODUCTS)
    warehouse.replace("silver.products", raw_df)
    warehouse.replace("silver.products", PRODUCTS.clean(raw_df))
    return spark.sql(f"SELECT * FROM {warehouse.expose('silver.products')}")


def publish_gold_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer value table to the configured database, overwrite it, and read it back."""
    database = JdbcStore.from_settings(spark, or_in_memory=True)
    df = customer_lifetime_value(spark, data_dir)
    database.replace(gold.CUSTOMER_VALUE.table, df)
    database.replace(gold.CUSTOMER_VALUE.table, df)
    return database.read(gold.CUSTOMER_VALUE.table)


def upsert_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders batch by batch, keeping the latest row per order line."""
    return _build_master(spark, data_dir, masters.ORDER_LINE_MASTER).select(
        *ORDERS.cleaned_columns, "_ingested_at"
    )


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert products batch by batch, keeping the latest row per product."""
    return _build_master(spark, data_dir, masters.PRODUCT_MASTER).select(
        *PRODUCTS.cleaned_columns, "_ingested_at"
    )


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert full and partial customer updates batch by batch, keeping the latest non-null value per field."""
    return drop_metadata(_build_master(spark, data_dir, masters.CUSTOMER_MASTER))


def upsert_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert returns batch by batch, keeping the latest row per return."""
    return _build_master(spark, data_dir, masters.RETURN_MASTER).select(
        *RETURNS.cleaned_columns, "_ingested_at"
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each customer's city and tier as SCD Type 2 history, preserving values a full refresh would overwrite."""
    run = create_scratch_run(spark)
    customers = read_cleaned(spark, data_dir, CUSTOMERS)
    return run.build(
        Step(
            "master.customer_history",
            lambda: masters.build_customer_history(customers),
            "_built_at",
        )
    )


def incremental_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply order batches incrementally, recomputing only the days affected by each batch."""
    warehouse = create_scratch_warehouse(spark)
    for batch_number, batch_df in enumerate(
        split_by_arrival(read_raw(spark, data_dir, ORDERS))
    ):
        apply_order_batch(warehouse, batch_df, Batch("orders", batch_number))
    return drop_metadata(warehouse.read(DAILY_TABLE))


def _build_silver_entity(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    run = create_scratch_run(spark)
    refresh_silver(run, [entity], partial(read_raw, spark, data_dir))
    run.check()
    return read_layer(run, "silver", entity).select(*entity.cleaned_columns)


def _refresh_from_raw(
    spark: SparkSession, data_dir: str, tables: tuple[gold.Kpi, ...]
) -> Run:
    run = create_scratch_run(spark)
    refresh_silver(run, read_raw=partial(read_raw, spark, data_dir))
    gold.refresh_gold(run, tables)
    return run


def _build_kpi(spark: SparkSession, data_dir: str, kpi: gold.Kpi) -> DataFrame:
    run = create_scratch_run(spark)
    gold.refresh_gold(run, [kpi], partial(read_cleaned, spark, data_dir))
    return _read_kpi(run, kpi)


def _read_kpi(run: Run, kpi: gold.Kpi) -> DataFrame:
    if kpi.table in run.problems:
        run.check()
    if kpi.table not in run.outcomes:
        empty_inputs = (
            entity.clean(run.spark.createDataFrame([], raw_schema(entity)))
            for entity in kpi.inputs
        )
        return kpi.build(*empty_inputs)
    return run.warehouse.read(kpi.table).drop(gold.GOLD_TIMESTAMP_COLUMN)


def _build_master(
    spark: SparkSession, data_dir: str, master: masters.MasterTable
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    for batch_df in split_by_arrival(read_raw(spark, data_dir, master.entity)):
        master.merge(warehouse, batch_df)
    return warehouse.read(master.table)
