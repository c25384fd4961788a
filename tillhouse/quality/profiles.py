"""Column profiling and type coercion statistics for raw data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillhouse.functions.money import sum_or_zero
from tillhouse.functions.names import column, source_columns
from tillhouse.functions.text import clean_string
from tillhouse.operators.cleaning import Entity
from tillhouse.operators.joins import union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each table's source columns: null counts, exact distinct count, maximum length and most frequent value.

    Each column is scanned once and aggregated separately, so a task only holds the values of a single column.
    The statistics are then computed from the distinct value counts, without a sort.
    """
    return union_all(
        [
            _profile_column(table, df, name)
            for table, df in tables.items()
            for name in source_columns(df.columns)
        ]
    )


def _profile_column(entity_name: str, df: DataFrame, column_name: str) -> DataFrame:
    counts_df = df.groupBy(column(column_name).cast("string").alias("value")).agg(
        F.count("*").alias("rows")
    )
    value, row_count = F.col("value"), F.col("rows")
    is_not_null = value.isNotNull()
    return counts_df.select(
        F.lit(entity_name).alias("entity"),
        F.lit(column_name).alias("column_name"),
        sum_or_zero(row_count).alias("total_rows"),
        sum_or_zero(F.when(~is_not_null, row_count)).alias("null_rows"),
        sum_or_zero(
            F.when(is_not_null & clean_string(value).isNull(), row_count)
        ).alias("null_like_rows"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
        _most_frequent(value, row_count).alias("top_value"),
        F.coalesce(F.max(F.when(is_not_null, row_count)), F.lit(0)).alias("top_count"),
    )


def count_coercions(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count the parsed, missing and malformed raw values in each column that cleaning converts to a non-string type.

    In silver, defaults mask missing and malformed values. `top_malformed` shows which new parsing rule would help most.
    """

    def build_parse_result(name: str, parsed: Column) -> list[Column]:
        return [parsed.isNotNull().alias("parses"), column(name).alias("value")]

    unpivoted_dfs = []
    for entity, raw_df in tables.items():
        typed_cols = [
            field.name
            for field in entity.typed(raw_df).schema
            if not isinstance(field.dataType, StringType)
        ]
        parse_results = {
            name: build_parse_result(name, parsed)
            for name, parsed in entity.parsed.items()
            if name in typed_cols
        }
        unpivoted_dfs.append(_unpivot_columns(entity.name, raw_df, parse_results))
    is_parsed = F.col("parses")
    value = F.col("value")
    row_count = F.col("rows")
    counts_df = (
        union_all(unpivoted_dfs)
        .groupBy(
            "entity", "column_name", "parses", F.when(~is_parsed, value).alias("value")
        )
        .agg(F.sum(row_count).alias("rows"))
    )
    is_malformed = clean_string(value).isNotNull()
    return counts_df.groupBy("entity", "column_name").agg(
        sum_or_zero(F.when(is_parsed, row_count)).alias("parsed"),
        sum_or_zero(F.when(~is_parsed & ~is_malformed, row_count)).alias("missing"),
        sum_or_zero(F.when(is_malformed, row_count)).alias("malformed"),
        _most_frequent(F.when(is_malformed, value), row_count).alias("top_malformed"),
    )


def _unpivot_columns(
    entity_name: str, df: DataFrame, exprs_by_column: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Unpivot `exprs_by_column` to one row per cell. A zero-count row keeps each column present if `df` is empty."""
    column_structs = F.array(
        *(
            F.struct(F.lit(name).alias("column_name"), *exprs)
            for name, exprs in exprs_by_column.items()
        )
    )
    placeholders_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(exprs_by_column))).alias("column_name"),
        F.lit(0).alias("rows"),
    )
    unpivoted_df = df.select(F.inline(column_structs), F.lit(1).alias("rows"))
    return union_all([unpivoted_df, placeholders_df]).withColumn(
        "entity", F.lit(entity_name)
    )


def _most_frequent(value: Column, row_count: Column) -> Column:
    """Return an aggregate for the non-null value with the highest row count, breaking ties by smallest value."""
    return F.min(F.when(value.isNotNull(), F.struct(-row_count, value.alias("value"))))[
        "value"
    ]
