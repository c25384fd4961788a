"""Connected components by star contraction (Kiveris et al., "Connected Components in MapReduce and Beyond")."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import HotKeys
from tillhouse.storage.scratch import superseding


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column undirected edge list to its `root`, the smallest node in its component.

    Roots have no row of their own. The number of iterations is logarithmic in the path length,
    and the number of edges never grows.
    """
    endpoint_cols = input_edges.columns
    checkpoint = superseding("links")
    edges = input_edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    while True:
        edges = checkpoint(edges.filter(F.col("node") != F.col("root")).distinct())
        if _is_star_forest(edges):
            return edges
        # Pointer jumping: redirect each edge from its smaller endpoint to that endpoint's smallest parent.
        next_hops = edges.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("onward")
        )
        redirected = HotKeys.find(edges, ["root"]).join(edges, next_hops, "left")
        redirected = redirected.select(
            "node", F.coalesce("onward", "root").alias("root")
        )
        # Small-star step: connect each node and all of its parents to the smallest parent.
        min_parents = redirected.groupBy("node").agg(F.min("root").alias("lowest"))
        joined = HotKeys.find(edges, ["node"]).join(redirected, min_parents, "inner")
        source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
            F.col("root")
        )
        edges = joined.select(source_node.alias("node"), F.col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()
