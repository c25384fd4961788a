"""Queries that write a data directory's tables to a scratch warehouse and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import (
    read_cleaned,
    read_raw,
    read_table,
    create_scratch_warehouse,
)
from tillhouse.entities import CUSTOMERS, RETURNS
from tillhouse.functions.documents import json_field, json_type, with_parsed_json
from tillhouse.storage.jdbc import JdbcStore

# SQL string comparison ignores trailing spaces, so append a sentinel to each order ID before grouping.
# Derby fails on CLOBs (Spark's string mapping) when a sort spills to disk, so count a non-null flag for return_id.
_RETURNS_PER_ORDER_SQL = """
    SELECT SUBSTR(marked, 1, LENGTH(marked) - 1) AS "order_id", "return_count", "last_return_date"
    FROM (
        SELECT marked, COUNT(identified) AS "return_count", MAX("return_date") AS "last_return_date"
        FROM (
            SELECT CAST("order_id" || '.' AS VARCHAR(32000)) AS marked, "return_date",
                CASE WHEN "return_id" IS NOT NULL THEN 1 END AS identified
            FROM silver.returns
        ) claims
        GROUP BY marked
    ) grouped
"""


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned returns, then count returns per order by querying the table's catalog view."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.replace("silver.returns", read_cleaned(spark, data_dir, RETURNS))
    view = warehouse.expose("silver.returns")
    return spark.sql(
        f"SELECT order_id, count(*) AS return_count FROM {view} GROUP BY ALL"
    )


def scan_database_query(
    spark: SparkSession, data_dir: str, statement: str = _RETURNS_PER_ORDER_SQL
) -> DataFrame:
    """Count cleaned returns per order in the configured database and write the result to the warehouse."""
    database = JdbcStore.from_settings(spark, or_in_memory=True)
    warehouse = create_scratch_warehouse(spark)
    database.replace(
        "silver.returns",
        read_cleaned(spark, data_dir, RETURNS).select(*RETURNS.cleaned_columns),
    )
    result_df = database.query(statement)
    # Some databases return COUNT as a 32-bit integer.
    bigint_casts = {
        name: result_df[name].cast("bigint")
        for name, dtype in result_df.dtypes
        if dtype == "int"
    }
    warehouse.replace("gold.database_answer", result_df.withColumns(bigint_casts))
    return warehouse.read("gold.database_answer")


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw customers and read them back, preserving nulls, empty strings and whitespace."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.replace("bronze.customers", read_raw(spark, data_dir, CUSTOMERS))
    return warehouse.read("bronze.customers")


def write_json_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw records with a queryable JSON column, then extract each record's JSON type and status."""
    warehouse = create_scratch_warehouse(spark)
    document = F.col("document")
    records_df = with_parsed_json(
        read_table(spark, data_dir, "raw_records"), "raw_data"
    )
    warehouse.replace("bronze.records", records_df.drop("raw_data"))
    return warehouse.read("bronze.records").select(
        "record_id",
        json_type(document).alias("json_type"),
        json_field(document, "status").alias("status"),
    )
