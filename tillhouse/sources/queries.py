"""Queries over the archived landing files in a data directory."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import read_table, restore_landing
from tillhouse.entities import CUSTOMERS, ORDERS, PRODUCTS, RETURNS
from tillhouse.operators.cleaning import Entity
from tillhouse.sources.archive import list_archived_files
from tillhouse.sources.landing import (
    SUPPORTED_EXTENSIONS,
    filter_loadable_files,
    build_manifest,
)
from tillhouse.sources.reader import read_files


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loadable files of every delivery, with their route, target table and name collision flag."""
    return build_manifest(
        list_archived_files(read_table(spark, data_dir, "landing_files"))
    )


def scan_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all readable order files, across all four formats."""
    return _scan(spark, data_dir, ORDERS, SUPPORTED_EXTENSIONS)


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of the CSV order files as untrimmed strings."""
    return _scan(spark, data_dir, ORDERS, ["csv"])


def scan_pipe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of the pipe-delimited return files as untrimmed strings."""
    return _scan(spark, data_dir, RETURNS, ["txt"])


def scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON customer files as string columns. Missing keys and JSON nulls become null."""
    return _scan(spark, data_dir, CUSTOMERS, ["json"])


def scan_excel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of the product workbooks as strings."""
    return _scan(spark, data_dir, PRODUCTS, ["xlsx", "xls"])


def add_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key of every delivered order line with the path, name and extension of its source file."""
    files_df = filter_loadable_files(
        restore_landing(spark, data_dir, ORDERS.name).files(spark)
    )
    records_df = read_files(files_df).records(ORDERS.name, ORDERS.key)
    return records_df.select(
        *ORDERS.key, "_file_path", "_source_file", "_file_extension"
    )


def table_name_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target raw table for each loadable file."""
    return filter_loadable_files(read_table(spark, data_dir, "landing_files")).select(
        "file_path", "table_name"
    )


def _scan(
    spark: SparkSession, data_dir: str, entity: Entity, extensions: Collection[str]
) -> DataFrame:
    files_df = filter_loadable_files(
        restore_landing(spark, data_dir, entity.name).files(spark)
    )
    records_df = read_files(files_df, extensions).records(entity.name, entity.columns)
    return records_df.select(
        F.col("_file_path").alias("file_path"), *entity.columns, "_file_extension"
    )
