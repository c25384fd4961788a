"""Readers for a data directory: an export of the raw layer with one Parquet table, `NAME.parquet`, per input.

Each package's `queries` module runs that package's jobs against such a directory. Its tables are
raw_orders, raw_products, raw_customers and raw_returns (string columns with lineage metadata), landing_files
(archived source files), raw_records (JSON documents) and audit_log (the combined logs of earlier runs).
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import CUSTOMERS, PRODUCTS
from tillhouse.functions.dates import utc_now
from tillhouse.functions.names import table_name_from_file
from tillhouse.operators.cleaning import Entity
from tillhouse.plans.masters import current_customers, current_products
from tillhouse.plans.run import Run
from tillhouse.sources.archive import unpack_archive
from tillhouse.sources.landing import LandingFolder
from tillhouse.storage.scratch import scratch_path
from tillhouse.storage.warehouse import Warehouse


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's raw table, including any undeclared columns."""
    return read_table(spark, data_dir, f"raw_{entity.name}")


def raw_schema(entity: Entity) -> str:
    """Return the declared schema of an entity's raw table as a DDL string."""
    string_columns = (*entity.columns, "_source_file", "_file_extension")
    return ", ".join(
        [*(f"{name} string" for name in string_columns), "_ingested_at timestamp_ntz"]
    )


def read_declared(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read only the declared columns of an entity's raw table, which avoids a Spark job for schema inference."""
    return spark.read.schema(raw_schema(entity)).parquet(
        f"{data_dir}/raw_{entity.name}.parquet"
    )


def read_cleaned(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's raw table and clean it on the fly, keeping `_ingested_at`."""
    return entity.clean(read_declared(spark, data_dir, entity), keep=["_ingested_at"])


def read_product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current record for each product."""
    return current_products(read_cleaned(spark, data_dir, PRODUCTS))


def read_customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current attribute values for each customer."""
    return current_customers(read_cleaned(spark, data_dir, CUSTOMERS))


def restore_landing(
    spark: SparkSession, data_dir: str, table_name: str | None = None
) -> LandingFolder:
    """Unpack archived source files into a new landing folder, optionally only those named after `table_name`."""
    archive = read_table(spark, data_dir, "landing_files")
    if table_name is not None:
        archive = archive.filter(
            table_name_from_file(archive["file_path"]) == table_name
        )
    return unpack_archive(archive, scratch_path(spark, "landing"))


def create_scratch_warehouse(spark: SparkSession, name: str = "main") -> Warehouse:
    """Create an empty warehouse in scratch space, with a unique prefix to avoid catalog schema collisions."""
    root = scratch_path(spark, "warehouse")
    return Warehouse(spark, root, name, sql_prefix=f"w{root.rpartition('-')[2]}_")


def create_scratch_run(
    spark: SparkSession, clock: Callable[[], datetime] = utc_now
) -> Run:
    """Create a run backed by a new, empty scratch warehouse."""
    return Run(create_scratch_warehouse(spark), clock=clock)
