"""Product recommendations based on popularity and association rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.baskets import get_basket_items, find_frequent_pairs
from tillhouse.entities import UNKNOWN_CUSTOMER
from tillhouse.operators.joins import HotKeys, join_lookup, skew_inner_join, union_all
from tillhouse.operators.merge import repeat_rows
from tillhouse.operators.running import (
    with_range_blocks,
    preceding_count,
    top_n_per_group,
    with_running_aggregates,
)
from tillhouse.operators.spread import repartition_by_keys
from tillhouse.session import job_pool
from tillhouse.storage.scratch import materialize

# Minimum support and confidence for an association rule A -> B.
_MIN_SHARED_BASKETS = 2
_MIN_CONFIDENCE = 0.02
# Smooth confidence with a pseudocount of baskets containing A but not B, to discount chance co-occurrences.
_PRIOR_BASKETS = 20
# Number of top-ranked products to broadcast. Buyers who need lower-ranked ones go through a shuffle join.
_TOP_RANKS = 256


def recommend_products(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` highest-scoring products in `orders` that each known buyer has not purchased.

    A product's score is the share of all buyers who purchased it, plus the highest confidence of any
    association rule leading to it from one of this buyer's purchases. No cross join with the catalogue
    is needed: a product without a matching rule can qualify only if it is among the `top_n` most popular
    products that the buyer has not purchased.
    """
    history = orders.filter(
        (F.col("customer_id") != UNKNOWN_CUSTOMER) & (F.col("product_id") != "")
    )
    history = materialize(
        history.select("customer_id", "order_id", "product_id"), "history"
    )
    with job_pool(orders.sparkSession) as submit:
        rules_future = submit(_mine_association_rules, history)
        purchases = materialize(
            history.select("customer_id", "product_id").distinct(), "owned"
        )
        hot_keys_future = submit(HotKeys.find, purchases, ["customer_id"])
        popularity = _rank_by_popularity(
            purchases, purchases.select("customer_id").distinct().count()
        )
        popular = _get_popular_candidates(purchases, popularity, top_n)

    enriched_rules = materialize(
        join_lookup(rules_future.result(), popularity, "product_id", "inner"), "rules"
    )
    related = skew_inner_join(
        purchases.withColumnRenamed("product_id", "bought"), enriched_rules, "bought"
    )
    score = F.max("reach") + F.coalesce(F.max("confidence"), F.lit(0.0))
    candidates = union_all(
        [popular, related, purchases.withColumn("is_owned", F.lit(True))]
    )
    # Co-locate each non-skewed buyer's candidates in one partition so only the top N are shuffled again.
    salted_keys = ["customer_id", "piece"]
    scored = (
        repartition_by_keys(
            candidates.withColumn(
                "piece", hot_keys_future.result().piece_by("product_id")
            ),
            salted_keys,
        )
        .groupBy(*salted_keys, "product_id")
        .agg(score.alias("score"), F.count("is_owned").alias("owned"))
        .filter(F.col("owned") == 0)
    )
    recommendations = top_n_per_group(
        scored, ["customer_id"], [F.desc("score"), "product_id"], top_n, "list_rank"
    )
    return recommendations.select("customer_id", "list_rank", "product_id")


def _get_popular_candidates(
    purchases: DataFrame, popularity: DataFrame, top_n: int
) -> DataFrame:
    """Return enough top-ranked products per buyer to include `top_n` that they have not purchased."""
    is_top = F.col("place") <= _TOP_RANKS
    top_products = F.broadcast(popularity.filter(is_top))
    top_depth = F.count("place") + top_n
    depth = F.when(top_depth <= _TOP_RANKS, top_depth).otherwise(F.count("*") + top_n)
    buyers = (
        purchases.join(top_products, "product_id", "left")
        .groupBy("customer_id")
        .agg(depth.alias("depth"))
    )
    buyers = materialize(buyers, "buyers")
    top_ranks = buyers.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.least("depth", F.lit(_TOP_RANKS))))
    )
    tail_ranks = repeat_rows(
        buyers.filter(F.col("depth") > _TOP_RANKS), F.col("depth"), "place"
    ).filter(~is_top)
    return top_ranks.join(top_products, "place").unionByName(
        join_lookup(tail_ranks, popularity, "place", "inner")
    )


def _rank_by_popularity(purchases: DataFrame, num_buyers: int) -> DataFrame:
    """Return each product's rank by buyer count (`place`) and its share of all buyers (`reach`)."""
    order_by = [F.desc("count"), "product_id"]
    blocks = with_range_blocks(purchases.groupBy("product_id").count(), order_by)
    ranked = with_running_aggregates(
        blocks, [], order_by, F.col("block"), ahead=preceding_count()
    )
    reach = F.col("count") / max(num_buyers, 1)
    return materialize(
        ranked.select(
            "product_id", (F.col("ahead") + 1).alias("place"), reach.alias("reach")
        ),
        "chart",
    )


def _mine_association_rules(orders: DataFrame) -> DataFrame:
    """Return association rules `bought` -> `product_id` with their smoothed `confidence`."""

    def build_rule(antecedent: str, consequent: str) -> Column:
        return F.struct(
            F.col(f"product_{antecedent}").alias("bought"),
            F.col(f"product_{consequent}").alias("product_id"),
            (
                F.col("baskets") / (F.col(f"baskets_{antecedent}") + _PRIOR_BASKETS)
            ).alias("confidence"),
        )

    pairs = find_frequent_pairs(get_basket_items(orders), _MIN_SHARED_BASKETS)
    return pairs.select(
        F.inline(F.array(build_rule("a", "b"), build_rule("b", "a")))
    ).filter(F.col("confidence") >= _MIN_CONFIDENCE)
