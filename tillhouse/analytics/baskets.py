"""Market basket analysis. A basket is the set of products in one order and can be arbitrarily large.

Baskets are represented as (order_id, product_id) rows and are never collected into a single row.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import (
    join_lookups,
    join_lookup,
    skew_inner_join,
    union_all,
)
from tillhouse.operators.running import top_n_per_group
from tillhouse.storage.scratch import materialize

# Above this many products, self-joining a basket costs more than looking up candidate products in it.
LARGE_BASKET_THRESHOLD = 256

_PAIR_COLUMNS = ("product_a", "product_b")


def get_basket_items(orders_df: DataFrame) -> DataFrame:
    """Return distinct (order_id, product_id) rows from cleaned order lines, without blank IDs, materialized for reuse."""
    valid_df = orders_df.filter((F.col("order_id") != "") & (F.col("product_id") != ""))
    return materialize(valid_df.select("order_id", "product_id").distinct(), "baskets")


def find_frequent_pairs(
    items_df: DataFrame,
    min_support: int = 3,
    large_basket: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return the pairs (product_a < product_b) that co-occur in at least `min_support` baskets, with their lift.

    Products below `min_support` cannot be part of a frequent pair, so they are pruned before pairing.
    """
    support_df = materialize(
        items_df.groupBy("product_id").count().filter(F.col("count") >= min_support),
        "popular",
    )
    frequent_items_df = materialize(
        join_lookup(items_df, support_df, "product_id", "left_semi"), "common-entries"
    )
    large_baskets_df = (
        frequent_items_df.groupBy("order_id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > large_basket)
    )
    if large_baskets_df.isEmpty():
        pairs_df = _count_cooccurrences(frequent_items_df)
    else:
        large_basket_items_df = join_lookup(
            frequent_items_df,
            materialize(large_baskets_df, "large-baskets"),
            "order_id",
            "inner",
        )
        pairs_df = _count_cooccurrences_with_prefix_filter(
            frequent_items_df, large_basket_items_df, min_support
        )
    pairs_df = materialize(pairs_df.filter(F.col("baskets") >= min_support), "pairs")
    total_baskets = items_df.agg(F.count_distinct("order_id")).first()[0]
    support_lookups = {
        f"product_{side}": support_df.toDF(f"product_{side}", f"baskets_{side}")
        for side in "ab"
    }
    enriched_df = join_lookups(pairs_df, support_lookups)
    lift = (
        F.col("baskets")
        * float(total_baskets)
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    return enriched_df.select(
        *_PAIR_COLUMNS, "baskets", "baskets_a", "baskets_b", lift.alias("lift")
    )


def _count_cooccurrences(items_df: DataFrame) -> DataFrame:
    """Count the baskets containing each product pair. Pairs are aggregated map-side, before the shuffle."""
    left_df, right_df = (
        items_df.select("order_id", F.col("product_id").alias(side))
        for side in _PAIR_COLUMNS
    )
    pairs_df = skew_inner_join(left_df, right_df, "order_id").filter(
        F.col("product_a") < F.col("product_b")
    )
    return pairs_df.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("baskets"))


def _count_cooccurrences_with_prefix_filter(
    items_df: DataFrame, large_basket_items_df: DataFrame, min_support: int
) -> DataFrame:
    """Count all pairs that reach `min_support` exactly, prefix filtering to avoid self-joining the largest baskets.

    Up to `min_support - 1` of each product's largest baskets are deferred. A pair sharing `min_support` baskets is
    still generated from the smallest of them, and is then verified against the baskets deferred for either product.
    """
    large_basket_items_df = materialize(large_basket_items_df, "large-entries")
    deferred_df = top_n_per_group(
        large_basket_items_df,
        ["product_id"],
        [F.desc("size"), "order_id"],
        min_support - 1,
        "rank",
    )
    deferred_df = materialize(deferred_df.select("order_id", "product_id"), "set-aside")
    prefix_df = materialize(
        items_df.join(deferred_df, deferred_df.columns, "left_anti"),
        "remaining-entries",
    )
    candidates_df = materialize(
        _prune_candidate_pairs(
            _count_cooccurrences(prefix_df),
            large_basket_items_df,
            deferred_df,
            min_support,
        ),
        "meetings",
    )
    unverified_dfs = [
        join_lookup(
            candidates_df.select(*_PAIR_COLUMNS),
            deferred_df.toDF("order_id", side),
            side,
            "inner",
        )
        for side in _PAIR_COLUMNS
    ]
    membership_lookups = {
        ("order_id", side): large_basket_items_df.select(
            "order_id", F.col("product_id").alias(side)
        )
        for side in _PAIR_COLUMNS
    }
    verified_df = join_lookups(
        materialize(union_all(unverified_dfs).distinct(), "unchecked"),
        membership_lookups,
        "left_semi",
    )
    partial_counts_df = candidates_df.unionByName(
        verified_df.select(*_PAIR_COLUMNS, F.lit(1).alias("baskets"))
    )
    return partial_counts_df.groupBy(*_PAIR_COLUMNS).agg(
        F.sum("baskets").alias("baskets")
    )


def _prune_candidate_pairs(
    candidates_df: DataFrame,
    large_basket_items_df: DataFrame,
    deferred_df: DataFrame,
    min_support: int,
) -> DataFrame:
    """Keep the candidate pairs that could still reach `min_support` once their deferred baskets are counted.

    Each large basket hashes to one bit of a 64-bit mask. A basket deferred for one product cannot contain the
    other product if its bit is not set in that product's large-basket mask.
    """
    bitmask = F.bit_or(F.expr("shiftleft(1L, hash(order_id))"))
    masks_df = large_basket_items_df.groupBy("product_id").agg(bitmask.alias("large"))
    masks_df = masks_df.join(
        deferred_df.groupBy("product_id").agg(
            bitmask.alias("aside"), F.count("*").alias("count")
        ),
        "product_id",
    )
    masks_df = materialize(
        masks_df.select(
            "product_id", F.struct("large", "aside", "count").alias("marks")
        ),
        "basket-marks",
    )

    def get_overlap_upper_bound(this_side: str, other_side: str) -> Column:
        return F.coalesce(
            F.col(f"{this_side}.count")
            - F.expr(f"bit_count({this_side}.aside & ~{other_side}.large)"),
            F.lit(0),
        )

    for side in "ab":
        candidates_df = candidates_df.join(
            masks_df.toDF(f"product_{side}", side), f"product_{side}", "left"
        )
    # Both products rank baskets in the same order, so all uncounted shared baskets are in one product's deferred set.
    return candidates_df.filter(
        F.col("baskets")
        + F.greatest(
            get_overlap_upper_bound("a", "b"), get_overlap_upper_bound("b", "a")
        )
        >= min_support
    ).drop("a", "b")


def find_frequent_itemsets(
    items_df: DataFrame, min_support: int = 5, one_in: int = 2000, max_size: int = 4
) -> DataFrame:
    """Return itemsets of 2 to `max_size` products found in at least `min_support` baskets and 1/`one_in` of all baskets.

    Itemsets grow level by level, as in Apriori: two frequent itemsets in a basket are joined if only their last
    products differ. At most `one_in` times the mean basket size products can be frequent, which bounds the work per
    basket regardless of its size. FP-growth has no itemset size limit, so one repeated large basket would overwhelm it.
    """
    total_baskets = items_df.agg(F.count_distinct("order_id")).first()[0]
    support_threshold = max(min_support, math.ceil(total_baskets / one_in))
    candidates_df = items_df.toDF("order_id", "item_1")
    item_cols = ["item_1"]
    level_dfs = []
    while True:
        support_df = candidates_df.groupBy(*item_cols).agg(
            F.count("*").alias("baskets")
        )
        frequent_df = materialize(
            support_df.filter(F.col("baskets") >= support_threshold), "frequent"
        )
        level_dfs.append(
            frequent_df.select(F.array(*item_cols).alias("product_ids"), "baskets")
        )
        if len(item_cols) == max_size:
            return union_all(level_dfs[1:]).select(
                "product_ids", F.size("product_ids").alias("set_size"), "baskets"
            )
        occurrences_df = materialize(
            join_lookup(candidates_df, frequent_df, item_cols, "left_semi"),
            "occurrences",
        )
        last_col = item_cols[-1]
        next_col = f"item_{len(item_cols) + 1}"
        joined_df = skew_inner_join(
            occurrences_df,
            occurrences_df.withColumnRenamed(last_col, next_col),
            ["order_id", *item_cols[:-1]],
        )
        candidates_df = joined_df.filter(F.col(last_col) < F.col(next_col))
        item_cols = [*item_cols, next_col]
