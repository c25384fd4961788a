"""Data quality reports, each run against a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import (
    read_cleaned,
    read_declared,
    read_raw,
    read_table,
    restore_landing,
    create_scratch_run,
)
from tillhouse.entities import CUSTOMERS, ENTITIES, ORDERS, PRODUCTS, RETURNS
from tillhouse.functions.numbers import repair_price
from tillhouse.operators.cleaning import CAUSES_COLUMN
from tillhouse.operators.joins import union_all
from tillhouse.plans.gold import REVENUE_KPIS, refresh_gold
from tillhouse.plans.silver import read_layer, refresh_silver
from tillhouse.quality import audit_checks, deliveries, integrity, profiles
from tillhouse.quality.key_census import count_key_paths
from tillhouse.quality.quarantine import (
    RECOVERED_COLUMN,
    quarantine_table_name,
    read_quarantined_rows,
    refresh_quarantine,
    replay_repaired,
)
from tillhouse.sources.landing import filter_loadable_files
from tillhouse.sources.reader import inspect_files


def rejected_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all rows rejected during cleaning, and list each with its rejection reasons and lineage."""
    run = create_scratch_run(spark)
    refresh_quarantine(run, partial(read_raw, spark, data_dir))
    run.check()
    return read_quarantined_rows(run.warehouse)


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the prices of quarantined order lines, move recovered rows to silver, and report each line's outcome."""
    run = create_scratch_run(spark)
    raw_reader = partial(read_raw, spark, data_dir)
    refresh_silver(run, [ORDERS], raw_reader)
    refresh_quarantine(run, raw_reader, [ORDERS])
    run.check()
    replay_repaired(run, ORDERS, {"unit_price": repair_price})
    outcome = (
        F.when(F.col(RECOVERED_COLUMN), "recovered").otherwise("kept").alias("outcome")
    )
    silver_df = read_layer(run, "silver", ORDERS).select(
        *ORDERS.key, outcome, "unit_price", "net_revenue"
    )
    quarantine_cols = F.lit("quarantined").alias("outcome"), F.col(CAUSES_COLUMN).alias(
        "failed_columns"
    )
    return union_all(
        [
            silver_df,
            run.warehouse.read(quarantine_table_name(ORDERS)).select(
                *ORDERS.key, *quarantine_cols
            ),
        ]
    )


def coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parsed, missing and malformed values in each typed column."""
    return profiles.count_coercions(
        {entity: read_declared(spark, data_dir, entity) for entity in ENTITIES}
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts, distinct count, maximum length and most frequent value for every raw column."""
    return profiles.profile_columns(
        {entity.name: read_raw(spark, data_dir, entity) for entity in ENTITIES}
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate business keys that remain after cleaning and inflate the KPIs."""
    report_dfs = []
    for entity in ENTITIES:
        cleaned_df = read_cleaned(spark, data_dir, entity).select(
            *entity.cleaned_columns
        )
        key_aliases = dict(
            zip(entity.key, ("record_key", "line_product_id"), strict=False)
        )
        duplicates_df = integrity.find_duplicate_keys(
            cleaned_df, entity.key
        ).withColumnsRenamed(key_aliases)
        report_dfs.append(duplicates_df.withColumn("entity", F.lit(entity.name)))
    return union_all(report_dfs).select(
        "entity", "record_key", "line_product_id", "row_count", "versions"
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign keys in orders and returns, with the total amount for each."""
    return integrity.find_orphan_keys(
        {entity: read_cleaned(spark, data_dir, entity) for entity in ENTITIES}
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revenue KPI tables and reconcile their totals against the silver orders."""
    run = create_scratch_run(spark)
    refresh_silver(run, read_raw=partial(read_declared, spark, data_dir))
    refresh_gold(run, REVENUE_KPIS)
    run.check()
    silver_dfs = (
        read_layer(run, "silver", entity) for entity in (ORDERS, PRODUCTS, CUSTOMERS)
    )
    return integrity.reconcile_revenue(run.warehouse, *silver_dfs)


def return_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report returns that match no order line, predate their order or refund more than was paid."""
    return integrity.find_invalid_returns(
        read_cleaned(spark, data_dir, RETURNS), read_cleaned(spark, data_dir, ORDERS)
    )


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns appeared in each feed's files and when, to detect added and dropped columns."""
    report_df = inspect_files(
        filter_loadable_files(restore_landing(spark, data_dir).files(spark))
    )
    # Restoring a file resets its modification time, so read the original arrival time from the archive.
    arrivals_df = read_table(spark, data_dir, "landing_files").select(
        "file_path", "modified_at"
    )
    return deliveries.column_history(
        report_df.drop("modified_at").join(arrivals_df, "file_path")
    )


def landing_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deliveries in which one of the four entities has no usable records, with the reason."""
    landing = restore_landing(spark, data_dir)
    report_df = inspect_files(filter_loadable_files(landing.files(spark)))
    return deliveries.find_missing_feeds(
        landing.deliveries(spark), report_df, [entity.name for entity in ENTITIES]
    )


def json_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every key path in the raw JSON documents, with a record count per JSON type."""
    return count_key_paths(
        read_table(spark, data_dir, "raw_records"), "entity", "raw_data"
    )


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the table writes from all runs, sorted by warehouse and write order."""
    return audit_checks.number_writes(read_table(spark, data_dir, "audit_log"))


def audit_stale_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report KPI tables built from inputs that had not been refreshed that day."""
    return audit_checks.find_stale_gold_writes(read_table(spark, data_dir, "audit_log"))


def audit_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report writes whose row count dropped or spiked relative to the table's previous seven writes."""
    return audit_checks.find_volume_anomalies(read_table(spark, data_dir, "audit_log"))
