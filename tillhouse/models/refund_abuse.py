"""Anomaly scoring for accounts with excessive returns and refunds relative to their purchases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import UNKNOWN_CUSTOMER
from tillhouse.functions.dates import calendar_day
from tillhouse.functions.money import money_sum, round_half_even
from tillhouse.operators.joins import join_lookup, union_all
from tillhouse.operators.merge import deduplicate_by_key
from tillhouse.storage.scratch import materialize, materialize_if_large

# Maps each line-level signal to the reason shown to reviewers when its count is high.
_SIGNALS = {
    "returned": "returns many lines",
    "overclaimed": "claims more than was paid",
    "premature": "returns before ordering",
    "unordered": "returns products that the order did not hold",
}


def score_refund_behaviour(
    order_lines: DataFrame,
    returns: DataFrame,
    products: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Return one row per known buyer, with a `suspicion_score` in standard deviations and its `main_reason`.

    Expected values come from the category baseline of each of the current `order_lines`, which adjusts
    for product mix (shoes are returned more often than food) and account size. Only counts and refunds
    above their expected values add to the score. Scores above 3 warrant review.
    """
    facts = materialize(
        _build_line_facts(order_lines, returns, products), "refund-facts"
    )
    paid = F.col("paid")
    # Weight paid lines equally so an outlier amount cannot dominate the baseline refund ratio.
    refund_ratio = F.when(paid > 0, F.least(F.try_divide("claimed", paid), F.lit(1.0)))
    baselines = facts.groupBy("category").agg(
        *(
            ((F.sum(name) + 0.5) / (F.count("*") + 1)).alias(f"usual_{name}")
            for name in _SIGNALS
        ),
        F.coalesce(F.avg(refund_ratio), F.lit(0.0)).alias("usual_share"),
    )
    expected_refund = paid * F.col("usual_share")
    typical_refund = F.try_divide(F.sum(paid * expected_refund), F.sum(expected_refund))
    accounts = (
        join_lookup(facts, materialize(baselines, "refund-norms"), "category", "inner")
        .groupBy("customer_id")
        .agg(
            F.count_if(F.col("unordered") == 0).alias("order_lines"),
            *(F.sum(name).alias(f"{name}_lines") for name in _SIGNALS),
            *(F.sum(f"usual_{name}").alias(f"expected_{name}") for name in _SIGNALS),
            money_sum(paid).alias("paid"),
            money_sum(F.col("claimed")).alias("refunds_claimed"),
            F.sum(expected_refund).alias("expected_refunds"),
            F.greatest(
                typical_refund,
                F.try_divide(F.sum("claimed"), F.sum("returned")),
                F.lit(0.01),
            ).alias("unit"),
        )
    )
    z_scores = {
        reason: _poisson_z_score(F.col(f"{name}_lines"), F.col(f"expected_{name}"))
        for name, reason in _SIGNALS.items()
    }
    # Scale amounts by the account's typical refund so they can also be treated as Poisson counts.
    z_scores["reclaims much of the spend"] = _poisson_z_score(
        F.col("refunds_claimed") / F.col("unit"),
        F.col("expected_refunds") / F.col("unit"),
    )
    top_signal = F.greatest(
        *(
            F.struct(z.alias("size"), F.lit(reason).alias("text"))
            for reason, z in z_scores.items()
        )
    )
    return accounts.join(
        customers.select("customer_id", "full_name", "city"), "customer_id", "left"
    ).select(
        "customer_id",
        "full_name",
        "city",
        "order_lines",
        *(f"{name}_lines" for name in _SIGNALS),
        round_half_even(F.col("expected_returned")).alias("expected_returned_lines"),
        "paid",
        "refunds_claimed",
        round_half_even(F.col("expected_refunds")).alias("expected_refunds"),
        round_half_even(F.sqrt(sum(z * z for z in z_scores.values()))).alias(
            "suspicion_score"
        ),
        F.when(top_signal["size"] > 0, top_signal["text"]).alias("main_reason"),
    )


def _build_line_facts(
    order_lines: DataFrame, returns: DataFrame, products: DataFrame
) -> DataFrame:
    """Build one fact row per order line and per refund claim with no matching line in its order.

    Unmatched claims are attributed to the order's customer, or to the latest one if the order ID was
    reused. Returns ingested in multiple versions are deduplicated to the latest version.
    """
    line_keys = ["order_id", "product_id"]
    latest = deduplicate_by_key(
        returns,
        ["return_id", *line_keys],
        ["_ingested_at", "refund_amount", "return_date"],
    )
    claims = latest.groupBy(*line_keys).agg(
        money_sum(F.greatest("refund_amount", F.lit(0.0))).alias("claimed"),
        F.min(calendar_day("return_date")).alias("returned_on"),
    )
    paid = F.greatest("net_revenue", F.lit(0.0))
    claimed = F.col("claimed")
    is_unmatched = F.col("net_revenue").isNull()
    signals = {
        "returned": claimed.isNotNull(),
        "overclaimed": ~is_unmatched & (claimed > paid + 0.015),
        "premature": F.col("returned_on") < calendar_day("order_date"),
        "unordered": is_unmatched,
    }
    valid_lines = order_lines.filter(F.col("order_id") != "").select(
        *line_keys, "customer_id", "order_date", "net_revenue"
    )
    valid_lines = materialize_if_large(valid_lines, "lines")
    order_customers = valid_lines.groupBy("order_id").agg(
        F.max(F.struct("order_date", "customer_id")).alias("owner")
    )
    unmatched_claims = join_lookup(
        claims.join(valid_lines, line_keys, "left_anti"),
        order_customers.select("order_id", "owner.*"),
        "order_id",
        "inner",
    )
    combined = union_all(
        [valid_lines.join(claims, line_keys, "left"), unmatched_claims]
    )
    facts = combined.filter(F.col("customer_id") != UNKNOWN_CUSTOMER).select(
        "customer_id",
        "product_id",
        paid.alias("paid"),
        F.coalesce(claimed, F.lit(0.0)).alias("claimed"),
        *(
            F.when(condition, 1).otherwise(0).alias(name)
            for name, condition in signals.items()
        ),
    )
    categories = products.select("product_id", F.lower("category").alias("category"))
    return (
        join_lookup(facts, categories, "product_id")
        .drop("product_id")
        .fillna({"category": ""})
    )


def _poisson_z_score(observed: Column, expected: Column) -> Column:
    """Return the Poisson deviance residual, floored at zero, as a z-score that also suits small counts."""
    expected = expected + 0.01
    deviance = 2 * (observed * F.log(observed / expected) - (observed - expected))
    return F.when(
        observed > expected, F.sqrt(F.greatest(deviance, F.lit(0.0)))
    ).otherwise(0.0)
