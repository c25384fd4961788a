"""Profile the observed schema of JSON documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.documents import json_type, members, with_parsed_json
from tillhouse.operators.joins import union_all
from tillhouse.storage.scratch import materialize

_LEVELS_PER_PASS = 4


def count_key_paths(df: DataFrame, group_col: str, json_col: str) -> DataFrame:
    """Count records by `group_col`, key path and JSON type.

    Paths are JSON pointers, with '' as the document root. Objects are traversed, but arrays are not.
    Malformed JSON is counted under '' with type 'invalid'.

    Documents are first grouped by schema, and only one sample per schema is traversed. A single pass covers
    typical nesting depths; deeper objects are deferred to further passes until all have been visited.
    """
    schemas_df = (
        with_parsed_json(df, json_col)
        .groupBy(group_col, F.schema_of_variant("document").alias("shape"))
        .agg(F.count("*").alias("records"), F.any_value(json_col).alias("example"))
    )
    nodes_df = with_parsed_json(schemas_df, "example", "node").withColumn(
        "key_path", F.lit("")
    )
    visited_dfs = []
    while True:
        nodes_df = nodes_df.withColumn("json_type", F.lit(None).cast("string"))
        for _ in range(_LEVELS_PER_PASS):
            nodes_df = nodes_df.select(group_col, "records", F.inline(_expand_node()))
        path_counts = nodes_df.groupBy(
            group_col, "key_path", "json_type", F.to_json("node").alias("unvisited")
        )
        path_counts = materialize(
            path_counts.agg(F.sum("records").alias("records")), "key-paths"
        )
        visited_dfs.append(path_counts.filter(F.col("json_type").isNotNull()))
        unvisited_df = path_counts.filter(F.col("json_type").isNull())
        if unvisited_df.isEmpty():
            return union_all(visited_dfs).select(
                group_col, "key_path", "json_type", "records"
            )
        nodes_df = unvisited_df.withColumn("node", F.parse_json("unvisited"))


def _expand_node() -> Column:
    """Return an array of the current node, with its JSON type resolved, followed by its unvisited children."""
    path, node = F.col("key_path"), F.col("node")

    def build_node(key_path: Column, node_type: Column, value: Column) -> Column:
        return F.struct(
            key_path.alias("key_path"),
            node_type.alias("json_type"),
            value.alias("node"),
        )

    def build_child(member: Column) -> Column:
        escaped_key = F.replace(
            F.replace(member["key"], F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")
        )
        return build_node(
            F.concat(path, F.lit("/"), escaped_key),
            F.lit(None).cast("string"),
            member["value"],
        )

    current = build_node(
        path,
        F.coalesce("json_type", json_type(node), F.lit("invalid")),
        F.lit(None).cast("variant"),
    )
    return F.concat(
        F.array(current),
        F.coalesce(F.transform(F.map_entries(members(node)), build_child), F.array()),
    )
