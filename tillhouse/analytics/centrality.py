"""Product centrality in the co-purchase graph."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup, union_all
from tillhouse.operators.reach import count_reachable
from tillhouse.operators.spread import repartition_by_keys, estimate_task_count
from tillhouse.session import job_pool
from tillhouse.storage.scratch import cached, materialize, superseding

# Larger baskets use a hub node instead of pairwise edges. This affects only the execution strategy.
_MAX_PAIRWISE_BASKET_SIZE = 8
# Each task holds the scores of one source block and the partial sums of one target block.
_NODES_PER_BLOCK = 2_000_000


def compute_copurchase_pagerank(
    basket_items: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each connected product's distinct neighbour count (`neighbours`) and weighted PageRank `score`.

    Takes the output of `get_basket_items`. An edge is weighted by the number of baskets its two products share.
    Only small baskets are expanded into pairwise edges. A larger basket becomes a hub node: each product sends
    its per-edge contribution to the hub and receives the sum of the other products' contributions, so the cost
    is linear in the number of basket items regardless of basket size.
    """
    baskets = (
        basket_items.groupBy("order_id")
        .agg((F.count("*") - 1).alias("others"))
        .filter(F.col("others") > 0)
    )
    copurchases = join_lookup(
        basket_items, _assign_numeric_ids(baskets, "basket"), "order_id", "inner"
    )
    copurchases = materialize(copurchases.drop("order_id"), "shared-baskets")
    products = _assign_numeric_ids(
        copurchases.groupBy("product_id").agg(F.sum("others").alias("weight")), "node"
    )
    members = materialize(
        join_lookup(copurchases, products, "product_id", "inner").drop("product_id"),
        "members",
    )
    with job_pool(basket_items.sparkSession) as submit:
        neighbours = submit(_count_neighbours, members)
        scores = _run_pagerank(members, products, iterations, damping)
    return (
        products.join(neighbours.result(), "node")
        .join(scores, "node")
        .select("product_id", "neighbours", "score")
    )


def _assign_numeric_ids(rows: DataFrame, name: str) -> DataFrame:
    """Add a numeric surrogate key, which is much faster to join and group on than a string.

    The result is materialized because the generated ids are non-deterministic.
    """
    return materialize(rows.withColumn(name, F.monotonically_increasing_id()), name)


def _count_neighbours(members: DataFrame) -> DataFrame:
    edges = members.select("node", "basket")
    reachable = count_reachable(
        edges, edges.toDF("neighbour", "basket"), "node", "basket", "neighbour"
    )
    return materialize(
        reachable.select("node", (F.col("reached") - 1).alias("neighbours")),
        "neighbours",
    )


def _run_pagerank(
    members: DataFrame, nodes: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Run PageRank over edges that are partitioned once into a 2D grid of source and target blocks, then cached.

    Each score is replicated to one grid row and its update is aggregated from one grid column, so an iteration
    shuffles only a few values per product, regardless of how many baskets contain it.
    """
    is_pairwise = F.col("others") < _MAX_PAIRWISE_BASKET_SIZE
    pairwise_members = members.filter(is_pairwise)
    hub_members = members.filter(~is_pairwise)
    num_nodes = max(nodes.count(), 1)
    num_hubs = hub_members.select("basket").distinct().count()
    target_partitions = min(
        estimate_task_count(members) * 2,
        members.sparkSession.sparkContext.defaultParallelism,
    )
    num_blocks = math.ceil(
        max(math.sqrt(target_partitions), (num_nodes + num_hubs) / _NODES_PER_BLOCK)
    )

    node = F.col("node")
    hub = -1 - F.col("basket")
    share = 1 / F.col("weight")
    # A negative self-loop cancels the contribution that a product gets back from itself through the hub.
    direct_edges = _build_edges(pairwise_members).union(
        hub_members.select(node, node, -share)
    )
    with (
        cached(_partition_edges(direct_edges, num_blocks)) as edges,
        cached(
            _partition_edges(hub_members.select(node, hub, share), num_blocks)
        ) as to_hubs,
        cached(
            _partition_edges(hub_members.select(hub, node, F.lit(1.0)), num_blocks)
        ) as from_hubs,
    ):
        # Populate the caches first: Spark only knows the partitioning of cached data once it is computed.
        union_all([edges, to_hubs, from_hubs]).count()
        new_score = ((1 - damping) / num_nodes + damping * F.sum("score")).alias(
            "score"
        )
        scores, checkpoint = nodes.select(
            "node", F.lit(1 / num_nodes).alias("score")
        ), superseding("scores")
        for _ in range(iterations):
            contributions = _propagate_scores(scores, edges, num_blocks)
            if num_hubs:
                hub_totals = (
                    _propagate_scores(scores, to_hubs, num_blocks)
                    .groupBy("node")
                    .agg(F.sum("score").alias("score"))
                )
                contributions = contributions.union(
                    _propagate_scores(hub_totals, from_hubs, num_blocks)
                )
            scores = checkpoint(contributions.groupBy("node").agg(new_score))
    return scores


def _build_edges(members: DataFrame) -> DataFrame:
    """Build edges in both directions for each product pair in a basket, normalized by the source node's weight."""
    baskets = (
        repartition_by_keys(members, ["basket"])
        .groupBy("basket")
        .agg(F.collect_list(F.struct("node", "weight")).alias("all"))
    )
    pairs = baskets.select(F.inline("all"), "all").withColumn(
        "target", F.explode("all.node")
    )
    return pairs.filter(F.col("node") != F.col("target")).select(
        "node", "target", 1 / F.col("weight")
    )


def _get_block_id(name: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(num_blocks)).cast("int")


def _partition_edges(edges: DataFrame, num_blocks: int) -> DataFrame:
    """Repartition (source, target, share) edges into one partition per grid `cell`."""
    cell = _get_block_id("source", num_blocks) * num_blocks + _get_block_id(
        "target", num_blocks
    )
    return (
        edges.toDF("source", "target", "share")
        .withColumn("cell", cell)
        .repartitionById(num_blocks**2, "cell")
    )


def _propagate_scores(
    scores: DataFrame, edges: DataFrame, num_blocks: int
) -> DataFrame:
    """Return the `score` that each edge contributes to its target `node`."""
    first_cell = _get_block_id("node", num_blocks) * num_blocks
    replicated = scores.withColumn(
        "cell", F.explode(F.sequence(first_cell, first_cell + num_blocks - 1))
    )
    partitioned = replicated.withColumnRenamed("node", "source").repartitionById(
        num_blocks**2, "cell"
    )
    joined = edges.join(partitioned.hint("shuffle_hash"), ["cell", "source"])
    return joined.select(
        F.col("target").alias("node"), (F.col("score") * F.col("share")).alias("score")
    )
