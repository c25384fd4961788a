"""Schema drift and feed completeness checks on a load's file report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.names import parent_folder


def column_history(files_df: DataFrame) -> DataFrame:
    """Count the loaded files containing each column of a table, with first-seen and last-seen timestamps."""
    loaded_df = files_df.filter("loaded")
    totals_df = loaded_df.groupBy("table_name").agg(F.count("*").alias("files_total"))
    return (
        loaded_df.withColumn("column_name", F.explode("columns"))
        .groupBy("table_name", "column_name")
        .agg(
            F.count("*").alias("files_with"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
        .join(totals_df, "table_name")
        .select(
            "table_name",
            "column_name",
            "files_with",
            "files_total",
            "first_seen",
            "last_seen",
        )
    )


def find_missing_feeds(
    deliveries_df: DataFrame, files_df: DataFrame, expected_tables: Sequence[str]
) -> DataFrame:
    """Find the expected tables with no rows in each delivery folder, flagged 'absent', 'unreadable' or 'no_records'.

    These gaps would otherwise go unnoticed, because the tables still load from the other deliveries.
    """
    table = F.col("table_name")

    def build_feed_status(name: str) -> Column:
        problem = (
            F.when(F.count_if(table == name) == 0, "absent")
            .when(~F.bool_or((table == name) & F.col("loaded")), "unreadable")
            .when(
                ~F.bool_or((table == name) & (F.col("rows_loaded") > 0)), "no_records"
            )
        )
        return F.struct(F.lit(name).alias("table_name"), problem.alias("problem"))

    joined_df = deliveries_df.join(
        files_df.withColumn("delivery", parent_folder(F.col("file_path"))),
        "delivery",
        "left",
    )
    feeds_df = joined_df.groupBy("delivery").agg(
        F.array(*map(build_feed_status, expected_tables)).alias("feeds")
    )
    return feeds_df.select("delivery", F.inline("feeds")).filter(
        F.col("problem").isNotNull()
    )
